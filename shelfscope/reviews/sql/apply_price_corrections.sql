-- Amounts are worked out on whole numbers: slots and prices in units of 1e-4, factors in units of 1e-6.
-- uses: current_records
WITH scaled AS (
    SELECT *, record_type = 'VOLUMETRIC' AS is_scan, (slot1::DECIMAL(38, 4) * 10000)::HUGEINT AS units,
           (slot2::DECIMAL(38, 4) * 10000)::HUGEINT AS money,
           (coalesce(nullif(conv_factor, 0), 1)::DECIMAL(38, 6) * 1000000)::HUGEINT AS factor
    FROM current_records
    WHERE record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE')
), records AS (
    SELECT *, nullif(units * factor, 0) AS quantity,
           if(is_scan, (sign(money) * sign(quantity) * ((200000000 * abs(money) + abs(quantity)) // (2 * abs(quantity))))
                       ::DECIMAL(28, 0) * 0.01, coalesce(slot3, 0)) AS price
    FROM scaled
), reviews AS (
    SELECT *, 1 < row_number() OVER (
        PARTITION BY periodicity, period_id, store_id, record_type, code_group, code
        ORDER BY reviewed_at DESC, review_id DESC) AS overruled
    FROM report_reviews
), judged AS (
    SELECT review_id, is_scan, slot2, slot3, slot4, corrected_price,
           CASE WHEN corrected_price <= 0 THEN 'bad_price'
                WHEN is_scan IS NULL THEN 'no_record'
                WHEN overruled THEN 'overruled'
                WHEN v.item_id IS DISTINCT FROM r.item_id OR fact_price IS DISTINCT FROM price THEN 'outdated'
                WHEN is_scan AND quantity IS NULL THEN 'no_units'
                ELSE 'applied' END AS outcome,
           (corrected_price::DECIMAL(38, 4) * 10000)::HUGEINT * quantity AS repriced,
           if(corrected_factor > 0, money, sign(repriced) * ((abs(repriced) + 500000000000) // 1000000000000) * 100)
               AS new_money,
           if(corrected_factor > 0, nullif(units, 0) * (corrected_factor::DECIMAL(38, 6) * 1000000)::HUGEINT, quantity)
               AS new_quantity
    FROM reviews v LEFT JOIN records r USING (periodicity, period_id, store_id, record_type, code_group, code)
    WHERE corrected_price IS NOT NULL
), effects AS (
    SELECT review_id,
           if(is_scan, slot2::DOUBLE, round(slot3::DECIMAL(20, 4) * coalesce(slot4, 0), 2)::DOUBLE) AS old_value,
           if(is_scan, new_money / 10000, round(corrected_price::DECIMAL(20, 4) * coalesce(slot4, 0), 2)::DOUBLE)
               AS new_value,
           if(is_scan, sign(new_money) * sign(new_quantity)
                       * ((200000000 * abs(new_money) + abs(new_quantity)) // (2 * abs(new_quantity))) / 100,
              corrected_price::DOUBLE) AS new_price
    FROM judged
    WHERE outcome = 'applied'
)
SELECT review_id, outcome, old_value, new_value, new_price FROM judged LEFT JOIN effects USING (review_id)
