-- The weekly report chooses by tag and the monthly one by key.
-- uses: items_by_tag, items_by_key
SELECT * REPLACE ('weekly' AS request_id) FROM items_by_tag
UNION ALL
SELECT * REPLACE ('monthly' AS request_id) FROM items_by_key
