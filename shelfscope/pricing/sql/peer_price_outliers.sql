-- Medians are taken in cents, where doubles are exact.
-- uses: prices
WITH centred AS (
    SELECT *, (price * 100)::DOUBLE AS cents, median(cents) OVER peers AS middle, count(*) OVER peers AS store_count
    FROM prices
    WINDOW peers AS (PARTITION BY periodicity, period_id, item_id)
), spread AS (
    SELECT *, median(abs(cents - middle)) OVER (PARTITION BY periodicity, period_id, item_id) AS deviation FROM centred
)
SELECT periodicity, period_id, store_id, item_id, price::DOUBLE AS price,
       middle / 100 AS median_price, deviation / 100 AS median_deviation, store_count
FROM spread
WHERE store_count >= 5 AND abs(cents - middle) > 5 * deviation AND 5 * abs(cents - middle) > middle
