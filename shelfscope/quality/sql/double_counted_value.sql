-- uses: measured, pivot_attributes
WITH reportable AS (
    SELECT * FROM measured
    SEMI JOIN periods USING (periodicity, period_id)
    SEMI JOIN (FROM stores WHERE channel IN ('GROC', 'TOBA', 'LCON', 'HREV')) USING (store_id)
    SEMI JOIN pivot_attributes USING (item_id)
), latest AS (
    SELECT * FROM reportable
    WHERE code_group IS NOT NULL AND code IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY periodicity, period_id, store_id, record_type, code_group, code
        ORDER BY loaded_at DESC, modified_flag DESC NULLS LAST, item_id DESC NULLS LAST, conv_factor DESC NULLS LAST,
                 slot1 DESC NULLS LAST, slot2 DESC NULLS LAST, slot3 DESC NULLS LAST, slot4 DESC NULLS LAST)
    UNION ALL
    SELECT DISTINCT * FROM reportable WHERE code_group IS NULL OR code IS NULL
), reported AS (
    SELECT periodicity, period_id, store_id, count(*) AS n, coalesce(sum(value), 0) AS value FROM reportable GROUP BY ALL
), kept AS (
    SELECT periodicity, period_id, store_id, count(*) AS n, coalesce(sum(value), 0) AS value FROM latest GROUP BY ALL
)
SELECT periodicity, period_id, store_id, reported.n AS reported_rows, reported.value::DOUBLE AS reported_value,
       kept.n AS current_rows, kept.value::DOUBLE AS current_value, (reported.value - kept.value)::DOUBLE AS added_value
FROM reported JOIN kept USING (periodicity, period_id, store_id)
WHERE reported.n > kept.n
