-- uses: measured, calendar
WITH sold AS (
    SELECT store_id, item_id, period_id, predecessor, sum(fact_sales) AS week_sales,
           count(*) FILTER (raw_price <= 0.9 * regular_price) > 0 AS promoted
    FROM measured JOIN calendar USING (periodicity, period_id)
    WHERE periodicity = 'weekly' AND is_scan AND store_id IS NOT NULL AND item_id IS NOT NULL
      AND fact_sales > 0 AND raw_price > 0
    GROUP BY ALL
), ordinary AS (
    SELECT store_id, item_id, avg(week_sales) AS usual_sales FROM sold WHERE NOT promoted GROUP BY ALL
), marked AS (
    SELECT *, (lag(period_id) OVER (PARTITION BY store_id, item_id ORDER BY period_id) = predecessor)
              IS NOT TRUE AS begins
    FROM sold
    WHERE promoted
), episodes AS (
    SELECT *, max(period_id) FILTER (begins) OVER (PARTITION BY store_id, item_id ORDER BY period_id) AS first_period
    FROM marked
)
SELECT store_id, item_id, first_period, max(period_id) AS last_period, count(*) AS weeks,
       sum(week_sales)::DOUBLE AS fact_sales, avg(week_sales) / max(usual_sales) AS uplift
FROM episodes LEFT JOIN ordinary USING (store_id, item_id)
GROUP BY ALL
