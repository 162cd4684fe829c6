-- Each price with the same store and item's price and value in the preceding period, if any.
-- uses: prices, calendar
SELECT p.*, earlier.price AS old_price, earlier.value AS old_value
FROM (FROM prices JOIN calendar USING (periodicity, period_id)) p
LEFT JOIN prices earlier ON earlier.periodicity = p.periodicity AND earlier.period_id = p.predecessor
                        AND earlier.store_id = p.store_id AND earlier.item_id = p.item_id
