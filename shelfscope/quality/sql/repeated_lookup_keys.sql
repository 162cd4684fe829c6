-- uses: measured, grouped_stores, item_benchmarks
WITH records AS (
    FROM measured JOIN grouped_stores USING (store_id)
), mentions AS (
    SELECT 'description' AS lookup, signature AS key_id, code AS key_text, true AS in_lookup
    FROM code_texts
    WHERE text_kind = 'DESCRIPTION' AND signature IS NOT NULL AND code IS NOT NULL
    UNION ALL SELECT 'description', signature, code, false FROM records
    UNION ALL SELECT 'benchmark', item_id, store_group, true FROM item_benchmarks
    UNION ALL SELECT 'benchmark', item_id, store_group, false FROM records
)
SELECT lookup, key_id, key_text, count(*) FILTER (in_lookup) AS lookup_rows,
       count(*) FILTER (NOT in_lookup) AS observation_rows
FROM mentions
GROUP BY ALL
HAVING lookup_rows >= 2
