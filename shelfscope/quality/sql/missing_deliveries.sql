WITH expected AS (
    SELECT periodicity, period_id, store_id, count(o.loaded_at) AS row_count
    FROM (SELECT DISTINCT periodicity, period_id, store_id FROM store_samples)
    LEFT JOIN observations o USING (periodicity, period_id, store_id)
    WHERE period_id IS NOT NULL AND store_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, median(row_count) OVER (PARTITION BY periodicity, store_id) AS usual_rows,
       if(row_count = 0, 'missing', 'short') AS finding
FROM expected
QUALIFY row_count = 0 OR row_count < usual_rows / 2
