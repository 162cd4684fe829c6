-- uses: coded_records
WITH RECURSIVE uses AS (
    SELECT DISTINCT code_group, code, item_id FROM coded_records
), links AS (
    SELECT DISTINCT a.item_id AS one, b.item_id AS other FROM uses a JOIN uses b USING (code_group, code)
), reached AS (
    SELECT one AS origin, one AS item_id FROM links GROUP BY one HAVING min(other) = one
    UNION
    SELECT origin, other FROM reached JOIN links ON one = item_id WHERE other > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT item_id, min(origin) AS group_id FROM reached GROUP BY item_id)
