WITH pairs AS (
    SELECT signature, code, item_id, description, item_name, count(*) AS observation_rows,
           upper(regexp_replace(description, '[^A-Za-z0-9]', '', 'g')) AS said,
           upper(regexp_replace(item_name, '[^A-Za-z0-9]', '', 'g')) AS meant
    FROM observations
    JOIN products USING (item_id)
    JOIN (SELECT DISTINCT signature, code, description FROM code_texts WHERE text_kind = 'DESCRIPTION')
        USING (signature, code)
    GROUP BY ALL
), grams AS (
    SELECT *, list_distinct([substr(said, i, 3) FOR i IN range(1, length(said) - 1)]) AS said_grams,
           list_distinct([substr(meant, i, 3) FOR i IN range(1, length(meant) - 1)]) AS meant_grams
    FROM pairs
    WHERE length(said) >= 3 AND length(meant) >= 3
)
SELECT signature, code, item_id, description, item_name,
       len(list_intersect(said_grams, meant_grams)) / least(len(said_grams), len(meant_grams)) AS overlap,
       observation_rows
FROM grams
WHERE overlap < 0.25
