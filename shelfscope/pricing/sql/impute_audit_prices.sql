WITH audits AS (
    FROM observations WHERE record_type = 'AUDIT_DTYPE' AND COLUMNS('^(period|store|item)_id$') IS NOT NULL
), candidates AS (
    SELECT *,
           (SELECT first(k.slot3 ORDER BY k.period_id DESC, k.slot3 DESC)::DOUBLE FROM audits k
            WHERE k.slot3 > 0 AND k.periodicity = a.periodicity AND k.store_id = a.store_id
              AND k.item_id = a.item_id AND k.period_id < a.period_id) AS earlier_price,
           (SELECT median((k.slot3::DECIMAL(28, 4) * 10000)::DOUBLE) / 10000 FROM audits k
            WHERE k.slot3 > 0 AND k.periodicity = a.periodicity AND k.period_id = a.period_id
              AND k.item_id = a.item_id) AS peer_price
    FROM audits a
    WHERE slot3 IS NULL
)
SELECT periodicity, period_id, store_id, item_id, code, coalesce(earlier_price, peer_price) AS price,
       CASE WHEN earlier_price > 0 THEN 'history' WHEN peer_price > 0 THEN 'peers' ELSE 'none' END AS filled_from
FROM candidates
