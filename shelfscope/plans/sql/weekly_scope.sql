-- The periods and channels of the standing weekly reports.
SELECT 0 AS request_id, periodicity, period_id, ['GROC', 'TOBA', 'LCON'] AS channels
FROM periods
WHERE periodicity = 'weekly' AND period_id <= 202506
ORDER BY period_id DESC
LIMIT 12
