-- uses: report_scope=requested_scope, report_items=collect_tags, report_rows
SELECT * EXCLUDE (loaded_at) FROM report_rows
