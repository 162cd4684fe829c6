-- The periods and channels of the standing monthly reports.
SELECT 0 AS request_id, periodicity, period_id, ['GROC', 'TOBA', 'LCON'] AS channels
FROM periods
WHERE periodicity = 'monthly' AND period_id <= 202502
ORDER BY period_id DESC
LIMIT 6
