-- uses: prices, item_benchmarks
SELECT *, item_id IN (SELECT item_id FROM item_benchmarks WHERE mean_price > 0) AS benchmarked_elsewhere
FROM (
    SELECT periodicity, item_id, store_group, count(DISTINCT store_id) AS store_count,
           sum(value)::DOUBLE AS value, max(period_id) AS last_period
    FROM prices
    GROUP BY ALL
) traded
WHERE NOT EXISTS (
    FROM item_benchmarks b
    WHERE b.mean_price > 0 AND b.item_id = traded.item_id AND b.store_group IS NOT DISTINCT FROM traded.store_group)
