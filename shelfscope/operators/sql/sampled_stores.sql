-- Markets, samples and decimal weight per period and store.
-- uses: summarize_markets
SELECT periodicity, period_id, store_id, markets,
       string_agg(sample_id, ', ' ORDER BY sample_id) AS samples,
       round(max(sample_weight)::DECIMAL(14, 6), 2) AS sample_weight
FROM summarize_markets JOIN store_samples USING (periodicity, period_id, store_id)
GROUP BY ALL
