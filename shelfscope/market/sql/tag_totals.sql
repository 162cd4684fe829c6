-- 4738381338321616896 is 36 to the 12th, the first number too long for a tag.
-- uses: expanded_amounts
WITH tagged AS (
    SELECT DISTINCT hierarchy_id, item_id, letter || to_base((node_id::HUGEINT - base)::BIGINT, 36) AS tag
    FROM hierarchy_nodes
    JOIN (VALUES ('L', 100000000000000000000), ('P', 200000000000000000000)) kinds(letter, base)
        ON node_id::HUGEINT >= base AND node_id::HUGEINT < base + 4738381338321616896
    WHERE hierarchy_id IS NOT NULL
)
SELECT hierarchy_id, tag, period_id, count(DISTINCT item_id) AS item_count, sum(COLUMNS('^expanded_'))::DOUBLE
FROM expanded_amounts JOIN tagged USING (item_id)
WHERE periodicity = 'monthly'
GROUP BY ALL
