-- Kept prices always form a range, so each step carries that range and the sums within it.
-- uses: prices
WITH RECURSIVE points AS (
    SELECT periodicity, item_id, (price * 100)::HUGEINT AS x FROM prices
), steps AS (
    SELECT periodicity, item_id, 0 AS step, count(*) AS n, sum(x) AS s, sum(x * x) AS q, min(x) AS low, max(x) AS high
    FROM points
    GROUP BY periodicity, item_id
    UNION ALL
    SELECT periodicity, item_id, step + 1, count(*), sum(x), sum(x * x), min(x), max(x)
    FROM steps JOIN points USING (periodicity, item_id)
    WHERE x BETWEEN low AND high AND (n * x - s) * (n * x - s) <= 9 * (n * q - s * s)
    GROUP BY periodicity, item_id, step, n
    HAVING count(*) < n
)
SELECT periodicity, item_id, max(n) AS price_count, min(n) AS kept_count, max(step) AS rounds,
       arg_max(s / (100 * n), step) AS mean_price, max(low) / 100 AS low_price, min(high) / 100 AS high_price
FROM steps
GROUP BY ALL
