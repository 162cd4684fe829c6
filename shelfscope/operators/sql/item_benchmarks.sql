-- Item benchmarks with their ranges, as decimals.
SELECT try_cast(trim(item_key) AS BIGINT) AS item_id, store_group, price AS mean_price,
       min(price) OVER same_key AS min_mean_price, max(price) OVER same_key AS max_mean_price
FROM (SELECT *, round(mean_price::DECIMAL(28, 4), 2) AS price FROM price_benchmarks)
WHERE key_type = '_NAN_' AND regexp_full_match(item_key, ' *[+-]?[0-9]+ *') AND item_id IS NOT NULL
WINDOW same_key AS (PARTITION BY item_key)
