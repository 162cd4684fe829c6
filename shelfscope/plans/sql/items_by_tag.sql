-- The items of the standing tag reports.
-- uses: standard_selection
SELECT 0 AS request_id, item_id, string_agg(tag, ', ' ORDER BY tag) AS tags FROM standard_selection GROUP BY item_id
