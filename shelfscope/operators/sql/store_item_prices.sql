-- uses: prices
SELECT periodicity, period_id, store_id, item_id, records, COLUMNS('^(fact_sales|value|price)$')::DOUBLE FROM prices
