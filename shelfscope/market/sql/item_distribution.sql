-- uses: prices, sampled_stores
WITH listings AS (
    SELECT periodicity, period_id, store_id, item_id, coalesce(sample_weight, default_weight) AS weight,
           sum(value) OVER (PARTITION BY periodicity, period_id, store_id) AS turnover
    FROM prices LEFT JOIN sampled_stores USING (periodicity, period_id, store_id)
    WHERE weight > 0
), active AS (
    SELECT periodicity, period_id, sum(weight) AS all_weight, sum(weight * turnover) AS all_trade
    FROM (SELECT DISTINCT * EXCLUDE (item_id) FROM listings)
    GROUP BY ALL
)
SELECT periodicity, period_id, item_id, count(*) AS store_count,
       sum(weight)::DOUBLE / max(all_weight)::DOUBLE AS numeric_distribution,
       sum(weight * turnover)::DOUBLE / max(all_trade)::DOUBLE AS weighted_distribution
FROM listings JOIN active USING (periodicity, period_id)
GROUP BY ALL
