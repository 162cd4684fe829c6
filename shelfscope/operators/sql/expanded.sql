-- Measured records of known stores with their store's details, weight and expanded measures.
-- uses: measured, grouped_stores, sampled_stores
SELECT *, coalesce(sample_weight, default_weight) AS weight,
       round_even(fact_sales::DOUBLE * weight::DOUBLE * 100, 0) / 100 AS expanded_sales,
       round_even(value::DOUBLE * weight::DOUBLE * 100, 0) / 100 AS expanded_value
FROM measured
JOIN grouped_stores USING (store_id)
LEFT JOIN sampled_stores USING (periodicity, period_id, store_id)
