-- uses: calendar
WITH marked AS (
    SELECT *, (lag(period_id) OVER in_time = predecessor) IS NOT TRUE AS enters
    FROM (SELECT DISTINCT * FROM store_markets WHERE COLUMNS(*) IS NOT NULL)
    JOIN calendar USING (periodicity, period_id)
    WINDOW in_time AS (PARTITION BY periodicity, store_id, index_id, market_id ORDER BY period_id)
), runs AS (
    SELECT *, max(period_id) FILTER (enters)
              OVER (PARTITION BY periodicity, store_id, index_id, market_id ORDER BY period_id) AS valid_from
    FROM marked
)
SELECT periodicity, store_id, index_id, market_id, valid_from, max(period_id) AS valid_to, count(*) AS period_count
FROM runs
GROUP BY ALL
