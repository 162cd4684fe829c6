-- uses: item_benchmarks, prices
WITH starting AS (
    SELECT item_id, store_group, max(mean_price) AS old_price
    FROM item_benchmarks
    WHERE store_group IS NOT NULL
    GROUP BY ALL
), observed AS (
    SELECT item_id, store_group,
           (((200 * sum(price))::HUGEINT + count(*)) // (2 * count(*)))::DECIMAL(28, 0) * 0.01 AS new_price
    FROM prices
    WHERE periodicity = 'monthly' AND store_group IS NOT NULL
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT item_id, store_group, old_price::DOUBLE AS old_price, coalesce(new_price, old_price)::DOUBLE AS mean_price,
       CASE WHEN starting.item_id IS NULL THEN 'inserted' WHEN new_price IS NULL THEN 'kept'
            ELSE 'updated' END AS action
FROM starting FULL JOIN observed USING (item_id, store_group)
