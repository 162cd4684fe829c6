-- uses: missing_deliveries, prices
WITH sources AS (
    SELECT periodicity, g.period_id, store_id, max(p.period_id) AS source_period
    FROM missing_deliveries g JOIN prices p USING (periodicity, store_id)
    WHERE finding = 'missing' AND p.period_id < g.period_id
    GROUP BY ALL
), donors AS (
    SELECT periodicity, item_id, a.period_id AS source_period, b.period_id, count(*) AS donor_stores,
           sum(b.fact_sales)::DOUBLE / sum(a.fact_sales)::DOUBLE AS sales_change,
           sum(b.value)::DOUBLE / sum(a.value)::DOUBLE AS value_change
    FROM prices a JOIN prices b USING (periodicity, store_id, item_id)
    WHERE a.period_id < b.period_id
    GROUP BY ALL
)
SELECT periodicity, period_id, store_id, item_id, source_period, coalesce(donor_stores, 0) AS donor_stores,
       fact_sales * coalesce(sales_change, 1) AS fact_sales, value * coalesce(value_change, 1) AS value
FROM sources
JOIN (SELECT * RENAME (period_id AS source_period) FROM prices) USING (periodicity, store_id, source_period)
LEFT JOIN donors USING (periodicity, item_id, source_period, period_id)
