-- Twenty steps, scaling by channel and by area in turn.
-- uses: expanded
WITH RECURSIVE frame AS (
    SELECT store_id, channel, area,
           sum(default_weight) OVER (PARTITION BY channel)::DOUBLE AS channel_target,
           sum(default_weight) OVER (PARTITION BY area)::DOUBLE AS area_target
    FROM stores
    WHERE channel IS NOT NULL AND area IS NOT NULL AND default_weight > 0
), steps AS (
    SELECT DISTINCT periodicity, period_id, store_id, weight::DOUBLE AS start_weight, weight::DOUBLE AS raked_weight,
           0 AS step, true AS by_channel
    FROM expanded SEMI JOIN frame USING (store_id)
    WHERE period_id IS NOT NULL AND weight > 0
    UNION ALL
    SELECT periodicity, period_id, store_id, start_weight,
           raked_weight * if(by_channel, channel_target, area_target)
               / sum(raked_weight) OVER (PARTITION BY periodicity, period_id, if(by_channel, channel, area)),
           step + 1, NOT by_channel
    FROM steps JOIN frame USING (store_id)
    WHERE step < 20
)
SELECT periodicity, period_id, store_id, start_weight, raked_weight FROM steps WHERE step = 20
