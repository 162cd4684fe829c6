-- uses: expanded_amounts, pivot_attributes
SELECT periodicity, period_id, module_id, brand, total::DOUBLE AS expanded_value,
       total::DOUBLE / sum(total) OVER (PARTITION BY periodicity, period_id, module_id)::DOUBLE AS value_share,
       rank() OVER (PARTITION BY periodicity, period_id, module_id ORDER BY total DESC)::INT AS value_rank
FROM (
    SELECT periodicity, period_id, module_id, brand, sum(expanded_value) AS total
    FROM expanded_amounts JOIN pivot_attributes USING (item_id)
    WHERE expanded_value > 0
    GROUP BY ALL
)
