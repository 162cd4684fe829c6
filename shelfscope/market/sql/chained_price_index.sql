-- uses: price_steps
WITH links AS (
    SELECT periodicity, module_id, period_id, count(ratio) AS matched_pairs, coalesce(geomean(ratio), 1) AS price_link
    FROM (
        SELECT *,
               if(price <= 3 * old_price AND old_price <= 3 * price, price::DOUBLE / old_price::DOUBLE, NULL) AS ratio
        FROM price_steps JOIN products USING (item_id)
    )
    WHERE module_id IS NOT NULL
    GROUP BY periodicity, module_id, period_id
)
SELECT *, 100 * product(price_link) OVER (PARTITION BY periodicity, module_id ORDER BY period_id) AS price_index
FROM links
