-- The words of each document that lie in a window of a benchmark item, and the items that they come from.
WITH items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
),
texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
item_windows AS (
    SELECT item_id, words[place:place + 12] AS passage
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 12, 1) + 1)) AS place FROM items WHERE len(words) > 0)
),
ahead AS (
    SELECT doc_id, place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
),
text_windows AS (
    SELECT doc_id, place, words[1:width] AS passage
    FROM ahead JOIN (SELECT DISTINCT len(passage) AS width FROM item_windows) ON width <= len(words)
),
hits AS (
    SELECT doc_id, count(DISTINCT hit) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS hit
        FROM text_windows JOIN item_windows USING (passage)
    )
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
