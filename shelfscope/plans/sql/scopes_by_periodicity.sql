-- The weekly and the monthly scope, each under its periodicity as the request.
-- uses: weekly_scope, monthly_scope
SELECT * REPLACE (periodicity AS request_id) FROM (FROM weekly_scope UNION ALL FROM monthly_scope)
