WITH one AS (
    SELECT item_id, node_id::VARCHAR AS node_id FROM hierarchy_nodes WHERE hierarchy_id = 1 AND COLUMNS(*) IS NOT NULL
), two AS (
    SELECT item_id, node_id::VARCHAR AS node_id FROM hierarchy_nodes WHERE hierarchy_id = 2 AND COLUMNS(*) IS NOT NULL
)
SELECT *, 1::BIGINT AS only_in FROM (FROM one EXCEPT FROM two) SEMI JOIN two USING (item_id)
UNION ALL
SELECT *, 2::BIGINT AS only_in FROM (FROM two EXCEPT FROM one) SEMI JOIN one USING (item_id)
