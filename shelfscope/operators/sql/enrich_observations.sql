-- uses: enriched
SELECT periodicity, period_id, store_id, item_id, code, period_label, store_group, markets, samples,
       sample_weight::DOUBLE AS sample_weight, supergroup_id, supergroup_name, module_id, module_name,
       item_type, item_name, pnu, wtu, piece, brand, packaging, factors, COLUMNS('mean_price')::DOUBLE
FROM enriched
