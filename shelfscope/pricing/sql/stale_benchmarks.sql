-- uses: prices, item_benchmarks
SELECT b.item_id, b.store_group, b.mean_price::DOUBLE AS mean_price,
       count(DISTINCT store_id) AS store_count, count(*) AS price_count,
       count(*) FILTER (5 * (price - b.mean_price) > b.mean_price) AS dearer,
       count(*) FILTER (5 * (b.mean_price - price) > b.mean_price) AS cheaper
FROM (SELECT DISTINCT item_id, store_group, mean_price FROM item_benchmarks WHERE mean_price > 0) b
JOIN prices p ON p.item_id = b.item_id AND p.store_group IS NOT DISTINCT FROM b.store_group
WHERE periodicity = 'monthly'
GROUP BY ALL
HAVING store_count >= 3 AND (dearer >= 0.8 * price_count OR cheaper >= 0.8 * price_count)
