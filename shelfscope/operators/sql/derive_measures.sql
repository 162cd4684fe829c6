-- uses: measured
SELECT periodicity, period_id, store_id, item_id, code, record_type,
       COLUMNS('_price$|sales$|^value$|^stock$|^purchases$')::DOUBLE
FROM measured
