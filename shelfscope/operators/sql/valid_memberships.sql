-- Market memberships paired with each market version that is valid in their period.
SELECT *
FROM store_markets JOIN markets USING (periodicity, market_id, index_id)
WHERE store_id IS NOT NULL AND period_id BETWEEN valid_from AND valid_to
