SELECT request_id, period_id, periodicity, period_label,
       row_number() OVER (PARTITION BY request_id ORDER BY period_id DESC)::INT AS recency
FROM report_requests JOIN periods USING (periodicity)
WHERE periodicity IN ('weekly', 'monthly') AND period_id <= period_to
QUALIFY recency <= periods_back
