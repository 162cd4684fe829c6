-- One decimal price per period, store and item, with the store's details.
-- uses: measured, grouped_stores
WITH totals AS (
    SELECT periodicity, period_id, store_id, item_id,
           count(*) AS records, sum(fact_sales) AS fact_sales, sum(value) AS value
    FROM measured JOIN periods USING (periodicity, period_id)
    WHERE fact_sales > 0 AND value > 0 AND item_id IS NOT NULL
    GROUP BY ALL
), scaled AS (
    SELECT *, (value * 1000000000000)::HUGEINT AS money, (fact_sales * 10000000000)::HUGEINT AS units FROM totals
)
SELECT * EXCLUDE (money, units), ((2 * money + units) // (2 * units))::DECIMAL(28, 0) * 0.01 AS price
FROM scaled JOIN grouped_stores USING (store_id)
WHERE price > 0
