SELECT o.periodicity, o.period_id, o.store_id, o.item_id, o.code, o.code_group, o.signature,
       d.description, s.description_suffix
FROM observations o
LEFT JOIN code_texts d ON d.text_kind = 'DESCRIPTION' AND d.signature = o.signature AND d.code = o.code
LEFT JOIN code_texts s ON s.text_kind = 'SUFFIX' AND s.signature = o.signature AND s.code = o.code
                      AND s.code_group = o.code_group AND o.period_id BETWEEN s.valid_from AND s.valid_to
