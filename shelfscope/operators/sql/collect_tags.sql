-- uses: resolve_tags, select_items
SELECT request_id, item_id, string_agg(tag, ', ' ORDER BY tag) AS tags
FROM (FROM resolve_tags UNION ALL FROM select_items)
WHERE item_id IS NOT NULL
GROUP BY ALL
