-- uses: expanded_amounts
SELECT periodicity, period_id, channel,
       CASE grouping(supergroup_id, module_id) WHEN 0 THEN 'module' WHEN 1 THEN 'supergroup' ELSE 'total' END AS grain,
       supergroup_id, module_id, count(DISTINCT store_id) AS store_count, count(DISTINCT item_id) AS item_count,
       sum(COLUMNS('^expanded_'))::DOUBLE
FROM expanded_amounts JOIN products USING (item_id)
WHERE supergroup_id IS NOT NULL AND module_id IS NOT NULL
GROUP BY periodicity, period_id, channel, ROLLUP (supergroup_id, module_id)
