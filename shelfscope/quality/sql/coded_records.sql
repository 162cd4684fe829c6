-- Scan and audit records that have both a code and an item.
SELECT *
FROM observations
WHERE record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE') AND COLUMNS('^(code_group|code|item_id)$') IS NOT NULL
