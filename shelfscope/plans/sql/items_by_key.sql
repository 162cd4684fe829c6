-- The items of the standing item reports.
-- uses: select_items
SELECT DISTINCT 0 AS request_id, item_id, tag AS tags FROM select_items
