-- uses: expanded
SELECT periodicity, period_id, store_id, item_id, code, COLUMNS('^(fact_sales|value|weight)$')::DOUBLE,
       expanded_sales, expanded_value
FROM expanded
