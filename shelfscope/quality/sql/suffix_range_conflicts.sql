WITH ranges AS MATERIALIZED (
    SELECT *, row_number() OVER () AS number, (valid_from <= valid_to) IS TRUE AS usable
    FROM code_texts
    WHERE text_kind = 'SUFFIX' AND signature IS NOT NULL AND code_group IS NOT NULL AND code IS NOT NULL
)
SELECT a.signature, a.code_group, a.code, count(DISTINCT a.number) AS range_count,
       count(DISTINCT a.number) FILTER (NOT a.usable) AS unusable_ranges,
       count(*) FILTER (a.number < b.number AND a.usable AND b.usable
                        AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to) AS overlapping_pairs
FROM ranges a JOIN ranges b USING (signature, code_group, code)
GROUP BY ALL
HAVING unusable_ranges > 0 OR overlapping_pairs > 0
