-- uses: current_records, calendar
SELECT later.periodicity, later.period_id, store_id, code_group, code, later.item_id,
       earlier.slot1::DOUBLE AS opening_stock, later.slot2::DOUBLE AS purchases, later.slot4::DOUBLE AS sales,
       later.slot1::DOUBLE AS stock,
       (earlier.slot1::DECIMAL(28, 4) + later.slot2 - later.slot4 - later.slot1)::DOUBLE AS imbalance
FROM (FROM current_records JOIN calendar USING (periodicity, period_id)) later
JOIN current_records earlier USING (periodicity, store_id, record_type, code_group, code)
WHERE record_type = 'AUDIT_DTYPE' AND earlier.period_id = later.predecessor AND imbalance <> 0
