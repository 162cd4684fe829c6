-- uses: decode_tags
SELECT t.request_id, h.hierarchy_id, t.node_id, h.item_id, t.tag
FROM decode_tags t
JOIN report_requests r USING (request_id)
JOIN hierarchy_nodes h ON h.node_id::VARCHAR = t.node_id
WHERE r.selection_mode = 'TAG' AND list_contains(r.hierarchy_ids, h.hierarchy_id)
