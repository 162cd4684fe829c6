-- Each period with its neighbours.
SELECT *, lag(period_id) OVER in_time AS predecessor, lead(period_id) OVER in_time AS successor
FROM periods
WINDOW in_time AS (PARTITION BY periodicity ORDER BY period_id)
