-- Each state's rows are worked out on their own, and then expanded.
-- uses: current_records, apply_price_corrections, sampled_stores
WITH merged AS (
    FROM current_records WHERE record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE')
), applied AS (
    FROM report_reviews JOIN apply_price_corrections USING (review_id) WHERE outcome = 'applied'
), corrected AS (
    SELECT m.* REPLACE (
               if(corrected_factor > 0, corrected_factor, conv_factor) AS conv_factor,
               if(corrected_factor > 0 OR review_id IS NULL, slot2, new_value::VARCHAR::DECIMAL(28, 4)) AS slot2,
               coalesce(corrected_price, slot3) AS slot3)
    FROM merged m LEFT JOIN applied USING (periodicity, period_id, store_id, record_type, code_group, code)
), known AS (
    FROM corrected WHERE record_type = 'AUDIT_DTYPE' AND slot3 > 0
), released AS (
    SELECT c.* REPLACE (coalesce(
               slot3,
               (SELECT first(k.slot3 ORDER BY k.period_id DESC, k.slot3 DESC) FROM known k
                WHERE k.periodicity = c.periodicity AND k.store_id = c.store_id AND k.item_id = c.item_id
                  AND k.period_id < c.period_id),
               (SELECT ceil(median((k.slot3::DECIMAL(28, 4) * 10000)::DOUBLE))::DECIMAL(24, 0) * 0.0001 FROM known k
                WHERE k.periodicity = c.periodicity AND k.period_id = c.period_id AND k.item_id = c.item_id)) AS slot3)
    FROM corrected c
), states AS (
    SELECT *, 'delivered' AS state FROM observations WHERE record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE')
    UNION ALL BY NAME SELECT *, 'merged' AS state FROM merged
    UNION ALL BY NAME SELECT *, 'corrected' AS state FROM corrected
    UNION ALL BY NAME SELECT *, 'released' AS state FROM released
), amounts AS (
    SELECT periodicity, period_id, module_id, state, coalesce(sample_weight, default_weight)::DOUBLE AS weight,
           if(record_type = 'VOLUMETRIC', slot1::DECIMAL(22, 4) * coalesce(conv_factor, 1), slot4) AS sales,
           if(record_type = 'VOLUMETRIC', slot2, round(slot3::DECIMAL(20, 4) * coalesce(slot4, 0), 2)::DECIMAL(34, 4))
               AS value,
           (round_even(sales::DOUBLE * weight * 100, 0) / 100)::DECIMAL(30, 2) AS expanded_sales,
           (round_even(value::DOUBLE * weight * 100, 0) / 100)::DECIMAL(30, 2) AS expanded_value
    FROM states
    JOIN stores USING (store_id)
    SEMI JOIN periods USING (periodicity, period_id)
    LEFT JOIN sampled_stores USING (periodicity, period_id, store_id)
    LEFT JOIN products USING (item_id)
)
SELECT periodicity, period_id, module_id, count(*) FILTER (state = 'released') AS records,
       coalesce(sum(expanded_value) FILTER (state = 'delivered'), 0)::DOUBLE AS delivered_value,
       coalesce(sum(expanded_value) FILTER (state = 'merged'), 0)::DOUBLE AS merged_value,
       coalesce(sum(expanded_value) FILTER (state = 'corrected'), 0)::DOUBLE AS corrected_value,
       coalesce(sum(expanded_value) FILTER (state = 'released'), 0)::DOUBLE AS released_value,
       coalesce(sum(expanded_sales) FILTER (state = 'released'), 0)::DOUBLE AS released_sales
FROM amounts
GROUP BY ALL
