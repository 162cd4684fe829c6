-- Scan and audit records with their measures as decimals. DuckDB divides decimals as doubles, so
-- prices are worked out on whole numbers: money in units of 1e-12 and quantities in units of 1e-10.
WITH scaled AS (
    SELECT *, record_type = 'VOLUMETRIC' AS is_scan,
           (slot2::DECIMAL(38, 4) * 1000000000000)::HUGEINT AS money,
           nullif(slot1::DECIMAL(38, 4) * 10000000000, 0)::HUGEINT AS units,
           nullif(slot1::DECIMAL(38, 4) * coalesce(nullif(conv_factor, 0), 1) * 10000000000, 0)::HUGEINT AS fact_units
    FROM observations
    WHERE record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE')
)
SELECT * EXCLUDE (money, units, fact_units),
       if(is_scan, (sign(money) * sign(units) * ((2 * abs(money) + abs(units)) // (2 * abs(units))))
                   ::DECIMAL(28, 0) * 0.01, coalesce(slot3, 0)) AS raw_price,
       if(is_scan, (sign(money) * sign(fact_units) * ((2 * abs(money) + abs(fact_units)) // (2 * abs(fact_units))))
                   ::DECIMAL(28, 0) * 0.01, coalesce(slot3, 0)) AS fact_price,
       if(is_scan, round(slot5::DECIMAL(28, 4), 2), NULL) AS regular_price,
       if(is_scan, slot1, slot4) AS sales,
       if(is_scan, slot1::DECIMAL(22, 4) * coalesce(conv_factor, 1), slot4) AS fact_sales,
       if(is_scan, slot2, round(slot3::DECIMAL(20, 4) * coalesce(slot4, 0), 2)::DECIMAL(34, 4)) AS value,
       if(is_scan, NULL, slot1) AS stock,
       if(is_scan, NULL, slot2) AS purchases
FROM scaled
