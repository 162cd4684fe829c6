-- The periods and channels of every runnable request.
-- uses: trailing_periods
SELECT request_id, p.periodicity, p.period_id, r.channels
FROM trailing_periods p JOIN report_requests r USING (request_id)
