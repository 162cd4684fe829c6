-- The report rows for report_scope (periods and channels) and report_items (items and tags), with
-- the time at which each observation arrived.
-- uses: enriched
SELECT request_id, r.loaded_at, period_label, period_id, channel, retailer, store_group, store_id, area, markets,
       store_status, samples, sample_weight::DOUBLE AS sample_weight, record_type, r.signature, s.description_suffix,
       r.code_group, r.code, d.description, supergroup_id, supergroup_name, module_id, module_name, tags, item_id,
       item_type, item_name, pnu, wtu, piece, brand, packaging, COLUMNS('^(raw|fact|regular|mean)_price$')::DOUBLE,
       '' AS comments, matched_code_group, code_suffix, conv_factor::DOUBLE AS conv_factor, modified_flag,
       COLUMNS('^(sales|fact_sales|value|stock|purchases)$')::DOUBLE, factors,
       COLUMNS('^(min|max)_mean_price$')::DOUBLE, expanded_sales, expanded_value
FROM (report_scope JOIN report_items USING (request_id))
JOIN enriched r USING (periodicity, period_id, item_id)
LEFT JOIN code_texts d ON d.text_kind = 'DESCRIPTION' AND d.signature = r.signature AND d.code = r.code
LEFT JOIN code_texts s ON s.text_kind = 'SUFFIX' AND s.signature = r.signature AND s.code = r.code
                      AND s.code_group = r.code_group AND period_id BETWEEN s.valid_from AND s.valid_to
WHERE list_contains(channels, channel)
