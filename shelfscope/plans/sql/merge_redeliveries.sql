-- uses: current_records
SELECT periodicity, period_id, store_id, record_type, code_group, code, loaded_at AT TIME ZONE 'UTC' AS loaded_at,
       modified_flag, item_id, COLUMNS('conv_factor|slot')::DOUBLE
FROM current_records
