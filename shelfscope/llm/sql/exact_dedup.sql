-- Each document with the smallest id among those whose texts are equal but for the kind and amount of white space.
WITH digests AS (
    SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id) = 1 AS kept, text_sha256
FROM digests
WINDOW equal AS (PARTITION BY text_sha256)
