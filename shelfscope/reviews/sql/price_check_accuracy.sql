-- uses: benchmark_deviations, peer_price_outliers, price_jumps
WITH findings AS (
    SELECT periodicity, period_id, store_id, item_id, 'benchmark_deviations' AS check_name FROM benchmark_deviations
    UNION SELECT periodicity, period_id, store_id, item_id, 'peer_price_outliers' FROM peer_price_outliers
    UNION SELECT periodicity, period_id, store_id, item_id, 'price_jumps' FROM price_jumps
), flags AS (
    SELECT *, true AS is_flagged FROM (FROM findings UNION SELECT * REPLACE ('any' AS check_name) FROM findings)
), verdicts AS (
    SELECT periodicity, period_id, store_id, item_id,
           NOT bool_and(coalesce(corrected_price, 0) <= 0 OR corrected_price IS NOT DISTINCT FROM fact_price) AS faulty
    FROM (
        FROM report_reviews
        QUALIFY 1 = row_number() OVER (
            PARTITION BY periodicity, period_id, store_id, item_id, record_type, code_group, code
            ORDER BY reviewed_at DESC, review_id DESC))
    GROUP BY ALL
), cases AS (
    SELECT *, unnest(['benchmark_deviations', 'peer_price_outliers', 'price_jumps', 'any']) AS check_name
    FROM (SELECT * EXCLUDE (check_name) FROM findings UNION SELECT * EXCLUDE (faulty) FROM verdicts)
    WHERE COLUMNS('^(periodicity|period_id|store_id|item_id)$') IS NOT NULL
)
SELECT periodicity, module_id, check_name, count(is_flagged) AS flagged,
       count(is_flagged) FILTER (faulty) AS hits, count(is_flagged) FILTER (NOT faulty) AS false_alarms,
       count(*) FILTER (faulty AND is_flagged IS NULL) AS misses,
       hits / nullif(hits + false_alarms, 0) AS precision, hits / nullif(hits + misses, 0) AS recall
FROM cases
JOIN products USING (item_id)
LEFT JOIN flags USING (periodicity, period_id, store_id, item_id, check_name)
LEFT JOIN verdicts USING (periodicity, period_id, store_id, item_id)
WHERE module_id IS NOT NULL
GROUP BY periodicity, module_id, check_name
