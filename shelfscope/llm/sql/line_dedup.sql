-- Each document without the lines inside three-line windows that have occurred before.
WITH split AS (
    SELECT doc_id, text, string_split(text, chr(10)) AS lines FROM documents
),
numbered AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split
),
windows AS (
    SELECT doc_id, place, line || chr(10) || lead(line) OVER onward || chr(10) || lead(line, 2) OVER onward AS passage
    FROM numbered
    WINDOW onward AS (PARTITION BY doc_id ORDER BY place)
),
later AS (
    SELECT doc_id, place FROM windows
    WHERE regexp_matches(passage, '[^ \t\r\n]')
    QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(line, chr(10) ORDER BY place) AS kept_text
    FROM numbered ANTI JOIN (SELECT doc_id, unnest(range(place, place + 3)) AS place FROM later) USING (doc_id, place)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(len(lines), 0) AS n_lines, coalesce(len(lines), 0) - coalesce(n_kept, 0) AS n_removed,
    CASE WHEN text IS NOT NULL THEN coalesce(kept_text, '') END AS kept_text
FROM split LEFT JOIN kept USING (doc_id)
