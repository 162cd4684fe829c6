-- Expanded records paired with each benchmark from which they deviate.
-- uses: expanded, item_benchmarks
SELECT r.*, b.mean_price, b.min_mean_price, b.max_mean_price
FROM expanded r
JOIN item_benchmarks b ON b.item_id = r.item_id AND b.store_group IS NOT DISTINCT FROM r.store_group
WHERE fact_price > 0 AND mean_price > 0 AND abs(fact_price - mean_price) > 0.5 * mean_price
