-- uses: collect_tags
SELECT periodicity, period_id, store_id, item_id, code, record_type, COLUMNS('slot')::DOUBLE,
       channel, retailer, shop_type, country, area, store_status, default_weight::DOUBLE AS default_weight
FROM observations JOIN periods USING (periodicity, period_id) JOIN stores USING (store_id)
WHERE record_type IN ('VOLUMETRIC', 'AUDIT_DTYPE')
  AND channel IN ('GROC', 'TOBA', 'LCON')
  AND item_id IN (SELECT item_id FROM collect_tags)
