-- uses: price_steps
WITH spells AS (
    SELECT *, max(period_id) FILTER (price IS DISTINCT FROM old_price)
              OVER (PARTITION BY periodicity, store_id, item_id ORDER BY period_id) AS first_period
    FROM price_steps
)
SELECT periodicity, store_id, item_id, first_period, max(period_id) AS last_period, count(*) AS period_count,
       max(price)::DOUBLE AS price, sum(fact_sales)::DOUBLE AS fact_sales
FROM spells
GROUP BY ALL
HAVING count(*) >= 6
