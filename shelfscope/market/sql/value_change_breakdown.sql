-- uses: prices, calendar
WITH dated AS (
    FROM prices JOIN calendar USING (periodicity, period_id) JOIN products USING (item_id) WHERE module_id IS NOT NULL
), earlier AS (
    SELECT periodicity, successor AS period_id, module_id, store_id, item_id, price AS old_price, value AS old_value
    FROM dated
    WHERE successor IS NOT NULL
), parts AS (
    SELECT periodicity, period_id, module_id, old_value AS previous_value, value,
           (price - old_price) * fact_sales AS price_effect,
           (value - old_value)::DECIMAL(38, 12) - price_effect AS volume_effect,
           if(old_value IS NULL, value, NULL) AS gained_value, if(value IS NULL, old_value, NULL) AS lost_value
    FROM (FROM dated WHERE predecessor IS NOT NULL)
    FULL JOIN earlier USING (periodicity, period_id, module_id, store_id, item_id)
)
SELECT periodicity, period_id, module_id, coalesce(sum(COLUMNS('value|effect')), 0)::DOUBLE
FROM parts
GROUP BY ALL
