-- uses: report_tags_monthly
WITH winners AS (
    FROM report_reviews
    WHERE periodicity = 'monthly' AND regexp_matches(comments, '[^ ]')
    QUALIFY 1 = row_number() OVER (
        PARTITION BY period_id, store_id, record_type, code_group, code, item_id
        ORDER BY reviewed_at DESC, review_id DESC)
)
SELECT r.* REPLACE (coalesce(w.comments, '') AS comments), w.review_id,
       if(w.review_id IS NULL, NULL, r.fact_price IS DISTINCT FROM w.fact_price::DOUBLE) AS price_changed
FROM report_tags_monthly r
LEFT JOIN winners w
    ON w.period_id = r.period_id AND w.store_id = r.store_id AND w.record_type = r.record_type
    AND w.item_id = r.item_id AND w.code_group IS NOT DISTINCT FROM r.code_group AND w.code IS NOT DISTINCT FROM r.code
