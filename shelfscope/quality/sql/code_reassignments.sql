-- uses: coded_records
WITH leaders AS (
    SELECT periodicity, code_group, code, period_id, item_id
    FROM coded_records
    WHERE period_id IS NOT NULL
    GROUP BY periodicity, code_group, code, period_id, item_id
    QUALIFY row_number() OVER (PARTITION BY periodicity, code_group, code, period_id
                               ORDER BY count(*) DESC, item_id) = 1
)
SELECT *, lag(period_id) OVER in_time AS previous_period_id, lag(item_id) OVER in_time AS previous_item_id
FROM leaders
WINDOW in_time AS (PARTITION BY periodicity, code_group, code ORDER BY period_id)
QUALIFY item_id <> previous_item_id
