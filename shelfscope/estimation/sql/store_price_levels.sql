-- uses: prices
WITH RECURSIVE kept AS (
    SELECT period_id, item_id, store_id, ln(price) AS log_price
    FROM prices
    WHERE periodicity = 'monthly'
    QUALIFY count(*) OVER (PARTITION BY period_id, item_id) >= 2
), effects AS (
    SELECT store_id, count(*) AS price_count, 0::DOUBLE AS effect, 0 AS step FROM kept GROUP BY store_id
    UNION ALL
    SELECT store_id, count(*), avg(log_price - cell_effect), step + 1
    FROM (
        SELECT *, avg(log_price - effect) OVER (PARTITION BY period_id, item_id) AS cell_effect
        FROM kept JOIN effects USING (store_id)
        WHERE step < 10
    )
    GROUP BY store_id, step
)
SELECT store_id, price_count, 100 * exp(effect - avg(effect) OVER ()) AS price_level FROM effects WHERE step = 10
