-- uses: report_scope=scopes_by_periodicity, report_items=items_by_periodicity, report_rows
SELECT request_id AS periodicity, * EXCLUDE (request_id, loaded_at) FROM report_rows
