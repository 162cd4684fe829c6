-- The selection that the standing tags make in hierarchies 1 and 2.
-- uses: typed_tags=standard_tags, decoded_tags
SELECT h.hierarchy_id, t.node_id, h.item_id, t.tag
FROM decoded_tags t JOIN hierarchy_nodes h ON h.node_id::VARCHAR = t.node_id
WHERE h.hierarchy_id IN (1, 2)
