-- uses: current_records, sampled_stores
WITH shelves AS (
    SELECT periodicity, period_id, store_id, item_id, coalesce(sample_weight, default_weight) AS weight,
           sum(slot1) AS stock, sum(coalesce(slot4, 0)) AS sales
    FROM current_records JOIN stores USING (store_id) LEFT JOIN sampled_stores USING (periodicity, period_id, store_id)
    WHERE record_type = 'AUDIT_DTYPE' AND item_id IS NOT NULL AND slot1 IS NOT NULL AND weight > 0
    GROUP BY ALL
)
SELECT periodicity, period_id, item_id, count(*) AS store_count,
       coalesce(sum(weight) FILTER (stock <= 0), 0)::DOUBLE / sum(weight)::DOUBLE AS out_of_stock_rate,
       sum(stock * weight)::DOUBLE AS expanded_stock,
       if(sum(sales * weight) > 0, expanded_stock / sum(sales * weight)::DOUBLE, NULL) AS periods_of_cover
FROM shelves
GROUP BY periodicity, period_id, item_id
