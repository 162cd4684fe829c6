-- Expanded records with their period, item, factors and benchmarks.
-- uses: expanded, pivot_attributes, list_factors, item_benchmarks
SELECT r.*, b.mean_price, b.min_mean_price, b.max_mean_price
FROM (
    FROM expanded
    JOIN periods USING (periodicity, period_id)
    JOIN pivot_attributes USING (item_id)
    LEFT JOIN list_factors USING (item_id)
) r
LEFT JOIN item_benchmarks b ON b.item_id = r.item_id AND b.store_group IS NOT DISTINCT FROM r.store_group
