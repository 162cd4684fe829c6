-- uses: report_tags_monthly
SELECT *, (SELECT count(*) FROM report_tags_monthly r WHERE r.item_id = s.item_id) AS data_rows
FROM standard_selection s
