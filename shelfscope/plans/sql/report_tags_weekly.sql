-- uses: report_scope=weekly_scope, report_items=items_by_tag, report_rows
SELECT * EXCLUDE (request_id, loaded_at) FROM report_rows
