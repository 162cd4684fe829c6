-- Expanded records of a known period, with their amounts as two-place decimals and 0 for null.
-- uses: expanded
SELECT periodicity, period_id, store_id, channel, item_id,
       coalesce(COLUMNS('^expanded_'), 0)::DECIMAL(30, 2)
FROM expanded
WHERE period_id IS NOT NULL
