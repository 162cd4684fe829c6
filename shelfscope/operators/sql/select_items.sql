SELECT DISTINCT request_id, -1::BIGINT AS hierarchy_id, '-1' AS node_id, item_id, '-1' AS tag
FROM (SELECT request_id, unnest(item_ids) AS item_id FROM report_requests WHERE selection_mode IS DISTINCT FROM 'TAG')
WHERE item_id IS NOT NULL
