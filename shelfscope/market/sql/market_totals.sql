-- uses: expanded_amounts, valid_memberships
SELECT periodicity, period_id, index_id, market_id, module_id, count(DISTINCT store_id) AS store_count,
       sum(COLUMNS('^expanded_'))::DOUBLE
FROM expanded_amounts
JOIN products USING (item_id)
JOIN (SELECT DISTINCT periodicity, period_id, store_id, index_id, market_id FROM valid_memberships)
    USING (periodicity, period_id, store_id)
WHERE module_id IS NOT NULL
GROUP BY ALL
