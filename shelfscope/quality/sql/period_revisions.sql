-- uses: measured
WITH versions AS (
    SELECT m.*, module_id, m.loaded_at::DATE - end_date AS delay, unnest([3, 7, 14, 28]) AS wait_days,
           row_number() OVER (
               PARTITION BY periodicity, period_id, store_id, record_type, code_group, code
               ORDER BY loaded_at DESC, modified_flag DESC NULLS LAST, item_id DESC NULLS LAST,
                        conv_factor DESC NULLS LAST, slot1 DESC NULLS LAST, slot2 DESC NULLS LAST,
                        slot3 DESC NULLS LAST, slot4 DESC NULLS LAST) AS age
    FROM (SELECT * REPLACE (loaded_at AT TIME ZONE 'UTC' AS loaded_at) FROM measured) m
    JOIN periods USING (periodicity, period_id)
    LEFT JOIN products USING (item_id)
    WHERE store_id IS NOT NULL AND code_group IS NOT NULL AND code IS NOT NULL
), views AS (
    SELECT *, false AS is_early FROM versions WHERE age = 1
    UNION ALL
    SELECT *, true FROM versions WHERE delay <= wait_days
    QUALIFY age = min(age) OVER (PARTITION BY periodicity, period_id, store_id, record_type, code_group, code, wait_days)
), records AS (
    SELECT periodicity, period_id, module_id, wait_days, store_id, record_type, code_group, code,
           count(*) FILTER (is_early) AS early_records, count(*) FILTER (NOT is_early) AS final_records,
           coalesce(sum(value) FILTER (is_early), 0) AS early, coalesce(sum(value) FILTER (NOT is_early), 0) AS late
    FROM views
    GROUP BY ALL
)
SELECT periodicity, period_id, module_id, wait_days, sum(COLUMNS('_records$'))::BIGINT,
       sum(early)::DOUBLE AS early_value, sum(late)::DOUBLE AS final_value,
       sum(abs(late - early))::DOUBLE AS gross_revision
FROM records
GROUP BY ALL
