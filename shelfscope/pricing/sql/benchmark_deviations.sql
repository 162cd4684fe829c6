-- uses: deviations
SELECT periodicity, period_id, store_id, item_id, code, record_type, store_group,
       COLUMNS('^(fact|mean)_price$')::DOUBLE, fact_price::DOUBLE / mean_price::DOUBLE AS price_ratio,
       fact_price NOT BETWEEN min_mean_price AND max_mean_price AS outside_range
FROM deviations
