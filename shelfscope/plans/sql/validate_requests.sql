-- uses: decode_tags
WITH findings AS (
    SELECT request_id,
           concat_ws(', ',
               if(periodicity IN ('weekly', 'monthly'), NULL, 'bad_periodicity'),
               if(period_to IS NULL, 'no_period_to', NULL),
               if(periods_back >= 1, NULL, 'bad_periods_back')) AS errors,
           if(list_count(channels) > 0, NULL, 'no_channels') AS channel_warning,
           CASE WHEN selection_mode = 'TAG' THEN concat_ws(', ',
                    if(list_count(tags) > 0, NULL, 'no_tags'),
                    if(list_count(hierarchy_ids) > 0, NULL, 'no_hierarchies'),
                    if(request_id IN (SELECT request_id FROM decode_tags WHERE node_id IS NULL), 'bad_tag', NULL))
                ELSE if(list_count(item_ids) > 0, NULL, 'no_items') END AS selection_warnings
    FROM report_requests
)
SELECT request_id, errors = '' AS runnable,
       nullif(concat_ws(', ', nullif(errors, ''), channel_warning, nullif(selection_warnings, '')), '') AS problems
FROM findings
