-- uses: deviations
WITH tried AS (
    SELECT d.*, x.conv_factor AS factor,
           abs(slot2::DECIMAL(38, 4) * 1000000000000)::HUGEINT AS money,
           abs(slot1::DECIMAL(38, 4) * x.conv_factor * 10000000000)::HUGEINT AS units,
           (sign(slot1) * sign(slot2) * ((2 * money + units) // (2 * units)))::DECIMAL(28, 0) * 0.01 AS price
    FROM (SELECT *, row_number() OVER () AS deviation FROM deviations WHERE is_scan) d
    JOIN cross_codes x ON x.item_id = d.item_id AND x.code_key <= 0 AND x.conv_factor > 0
)
SELECT periodicity, period_id, store_id, item_id, code, COLUMNS('^(conv_factor|fact_price|mean_price)$')::DOUBLE,
       factor::DOUBLE AS suggested_factor, price::DOUBLE AS suggested_price
FROM tried
WHERE abs(price - mean_price) <= 0.2 * mean_price
QUALIFY row_number() OVER (PARTITION BY deviation ORDER BY abs(price - tried.mean_price), factor) = 1
