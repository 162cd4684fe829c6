-- uses: sampled_stores
SELECT * REPLACE (sample_weight::DOUBLE AS sample_weight) FROM sampled_stores
