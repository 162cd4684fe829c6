-- uses: current_records
WITH sides AS (
    SELECT m.period_id, store_id, item_id,
           count(*) FILTER (r.periodicity = 'weekly') AS weekly_records,
           count(*) FILTER (r.periodicity = 'monthly') AS monthly_records,
           coalesce(sum(slot2) FILTER (r.periodicity = 'weekly'), 0) AS weekly_value,
           coalesce(sum(slot2) FILTER (r.periodicity = 'monthly'), 0) AS monthly_value
    FROM (FROM current_records JOIN periods USING (periodicity, period_id)) r
    JOIN periods m ON m.periodicity = 'monthly' AND CASE r.periodicity
        WHEN 'monthly' THEN r.period_id = m.period_id
        WHEN 'weekly' THEN r.end_date BETWEEN m.start_date AND m.end_date END
    WHERE record_type = 'VOLUMETRIC' AND item_id IS NOT NULL
    GROUP BY ALL
)
SELECT period_id, store_id, item_id, weekly_records, monthly_records, COLUMNS('_value$')::DOUBLE
FROM sides
WHERE abs(weekly_value - monthly_value) > 0.01 * greatest(abs(weekly_value), abs(monthly_value))
