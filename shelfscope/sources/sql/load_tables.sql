-- Rows and nulls per table, periodicity and column.
WITH counts AS (
    SELECT 'observations' AS table_name, periodicity AS piece, count(*) AS row_count, count(COLUMNS(*))
    FROM observations GROUP BY 2
    UNION ALL BY NAME
    SELECT 'periods' AS table_name, periodicity AS piece, count(*) AS row_count, count(COLUMNS(*))
    FROM periods GROUP BY 2
    UNION ALL BY NAME
    SELECT 'markets' AS table_name, periodicity AS piece, count(*) AS row_count, count(COLUMNS(*))
    FROM markets GROUP BY 2
    UNION ALL BY NAME
    SELECT 'store_markets' AS table_name, periodicity AS piece, count(*) AS row_count, count(COLUMNS(*))
    FROM store_markets GROUP BY 2
    UNION ALL BY NAME
    SELECT 'store_samples' AS table_name, periodicity AS piece, count(*) AS row_count, count(COLUMNS(*))
    FROM store_samples GROUP BY 2
    UNION ALL BY NAME
    SELECT 'stores' AS table_name, 'all' AS piece, count(*) AS row_count, count(COLUMNS(*)) FROM stores
    UNION ALL BY NAME
    SELECT 'products' AS table_name, 'all' AS piece, count(*) AS row_count, count(COLUMNS(*)) FROM products
    UNION ALL BY NAME
    SELECT 'hierarchy_nodes' AS table_name, 'all' AS piece, count(*) AS row_count, count(COLUMNS(*))
    FROM hierarchy_nodes
    UNION ALL BY NAME
    SELECT 'code_texts' AS table_name, 'all' AS piece, count(*) AS row_count, count(COLUMNS(*)) FROM code_texts
    UNION ALL BY NAME
    SELECT 'price_benchmarks' AS table_name, 'all' AS piece, count(*) AS row_count, count(COLUMNS(*))
    FROM price_benchmarks
    UNION ALL BY NAME
    SELECT 'cross_codes' AS table_name, 'all' AS piece, count(*) AS row_count, count(COLUMNS(*)) FROM cross_codes
    UNION ALL BY NAME
    SELECT 'report_requests' AS table_name, 'all' AS piece, count(*) AS row_count, count(COLUMNS(*))
    FROM report_requests
)
SELECT table_name, piece AS periodicity, column_name, row_count, row_count - filled AS null_count
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, piece, row_count))))
WHERE row_count > 0
