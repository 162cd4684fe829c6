-- uses: measured, grouped_stores, item_benchmarks
WITH checked AS (
    SELECT periodicity, store_id, retailer, item_id IS NULL AS is_uncoded, coalesce(fact_price, 0) <= 0 AS is_unpriced,
           coalesce(modified_flag, 0) <> 0 AS is_edited,
           EXISTS (FROM item_benchmarks b
                   WHERE b.item_id = r.item_id AND b.store_group IS NOT DISTINCT FROM s.store_group
                     AND fact_price > 0 AND mean_price > 0
                     AND abs(fact_price - mean_price) > 0.5 * mean_price) AS is_deviating
    FROM measured r JOIN grouped_stores s USING (store_id)
)
SELECT periodicity, store_id, retailer, count(*) AS records,
       count(*) FILTER (is_uncoded) AS uncoded, count(*) FILTER (is_unpriced) AS unpriced,
       count(*) FILTER (is_edited) AS edited, count(*) FILTER (is_deviating) AS deviating,
       count(*) FILTER (NOT (is_uncoded OR is_unpriced OR is_edited OR is_deviating)) / count(*) AS clean_share
FROM checked
GROUP BY ALL
