-- uses: valid_memberships
SELECT periodicity, period_id, store_id,
       string_agg(concat(market_id, ': ', market_label), ', ' ORDER BY market_id, coalesce(market_label, '')) AS markets
FROM valid_memberships
GROUP BY ALL
