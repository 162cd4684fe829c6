-- The latest version of every record with a complete key.
SELECT periodicity, period_id, store_id, record_type, code_group, code,
       loaded_at, modified_flag, item_id, conv_factor, slot1, slot2, slot3, slot4, slot5
FROM observations
WHERE COLUMNS('^(period_id|store_id|record_type|code_group|code)$') IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY periodicity, period_id, store_id, record_type, code_group, code
    ORDER BY loaded_at DESC, modified_flag DESC NULLS LAST, item_id DESC NULLS LAST, conv_factor DESC NULLS LAST,
             slot1 DESC NULLS LAST, slot2 DESC NULLS LAST, slot3 DESC NULLS LAST, slot4 DESC NULLS LAST,
             slot5 DESC NULLS LAST)
