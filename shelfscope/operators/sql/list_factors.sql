SELECT item_id, string_agg(rtrim(rtrim(conv_factor::VARCHAR, '0'), '.'), ', ' ORDER BY conv_factor) AS factors
FROM (SELECT DISTINCT item_id, conv_factor FROM cross_codes WHERE item_id IS NOT NULL AND code_key <= 0)
GROUP BY item_id
