-- uses: deviations
WITH stakes AS (
    SELECT periodicity, period_id, module_id, store_id, item_id, count(*) AS records,
           sum(abs((fact_price - mean_price) * coalesce(expanded_sales, 0)::DECIMAL(26, 2))) AS stake
    FROM deviations JOIN products USING (item_id)
    WHERE period_id IS NOT NULL AND module_id IS NOT NULL
    GROUP BY ALL
)
SELECT periodicity, period_id, module_id,
       row_number() OVER (PARTITION BY periodicity, period_id, module_id
                          ORDER BY stake DESC, store_id, item_id)::INT AS priority,
       store_id, item_id, records, stake::DOUBLE AS value_at_stake
FROM stakes
WHERE stake <> 0
QUALIFY priority <= 10
