-- uses: sampled_stores
WITH usual AS (
    SELECT *, (sample_weight * 100)::DOUBLE AS cents, median(cents) OVER (PARTITION BY periodicity, store_id) AS middle
    FROM sampled_stores
)
SELECT periodicity, period_id, store_id, sample_weight::DOUBLE AS sample_weight, middle / 100 AS usual_weight
FROM usual
WHERE cents > 3 * middle OR 3 * cents < middle
