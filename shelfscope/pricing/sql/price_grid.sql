-- uses: prices, item_benchmarks, monthly_scope
WITH grid AS (
    SELECT store_id, item_id, store_group,
           max(price) FILTER (place = 1) AS price_1, max(price) FILTER (place = 2) AS price_2,
           max(price) FILTER (place = 3) AS price_3, max(price) FILTER (place = 4) AS price_4,
           max(price) FILTER (place = 5) AS price_5, max(price) FILTER (place = 6) AS price_6
    FROM prices
    JOIN (SELECT *, rank() OVER (ORDER BY period_id DESC) AS place FROM monthly_scope) USING (periodicity, period_id)
    GROUP BY ALL
)
SELECT store_id, item_id, COLUMNS('^price_')::DOUBLE,
       (SELECT max(b.mean_price) FROM item_benchmarks b
        WHERE b.item_id = grid.item_id AND b.store_group IS NOT DISTINCT FROM grid.store_group)::DOUBLE AS mean_price
FROM grid
