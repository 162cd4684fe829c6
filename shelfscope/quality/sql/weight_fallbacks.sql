-- uses: expanded
SELECT periodicity, period_id, store_id,
       CASE WHEN m.markets IS NULL THEN 'no_market' WHEN s.store_id IS NULL THEN 'no_sample'
            ELSE 'null_weight' END AS reason,
       default_weight::DOUBLE AS default_weight, count(*) AS records, coalesce(sum(value), 0)::DOUBLE AS value
FROM expanded
LEFT JOIN summarize_markets m USING (periodicity, period_id, store_id)
LEFT JOIN (SELECT DISTINCT periodicity, period_id, store_id FROM store_samples) s
    USING (periodicity, period_id, store_id)
WHERE period_id IS NOT NULL AND sample_weight IS NULL
GROUP BY ALL
