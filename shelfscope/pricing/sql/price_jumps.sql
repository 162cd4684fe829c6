-- uses: price_steps
SELECT p.periodicity, p.period_id, p.store_id, p.item_id, p.old_price::DOUBLE AS previous_price,
       p.price::DOUBLE AS price, later.price::DOUBLE AS next_price,
       abs(later.price - p.old_price) <= 0.1 * p.old_price AS reverted
FROM price_steps p
LEFT JOIN prices later ON later.periodicity = p.periodicity AND later.period_id = p.successor
                      AND later.store_id = p.store_id AND later.item_id = p.item_id
WHERE greatest(p.price, p.old_price) >= 2 * least(p.price, p.old_price)
