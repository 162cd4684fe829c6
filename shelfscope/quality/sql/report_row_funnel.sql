-- uses: pivot_attributes
SELECT o.periodicity, o.period_id,
       CASE WHEN coalesce(record_type, '') NOT IN ('VOLUMETRIC', 'AUDIT_DTYPE') THEN 'other_record_type'
            WHEN c.period_id IS NULL THEN 'unknown_period'
            WHEN s.store_id IS NULL THEN 'unknown_store'
            WHEN coalesce(channel, '') NOT IN ('GROC', 'TOBA', 'LCON', 'HREV') THEN 'other_channel'
            WHEN o.item_id IS NULL THEN 'uncoded'
            WHEN p.item_id IS NULL THEN 'unknown_item'
            WHEN p.module_id IS NULL OR p.supergroup_id IS NULL THEN 'no_category'
            WHEN a.item_id IS NULL THEN 'no_attributes'
            ELSE 'reportable' END AS outcome,
       count(*) AS row_count
FROM observations o
LEFT JOIN periods c ON c.periodicity = o.periodicity AND c.period_id = o.period_id
LEFT JOIN stores s ON s.store_id = o.store_id
LEFT JOIN products p ON p.item_id = o.item_id
LEFT JOIN pivot_attributes a ON a.item_id = o.item_id
GROUP BY ALL
