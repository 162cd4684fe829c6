-- With a constant per store, the slope is that of the values less their store's mean.
-- uses: prices
WITH kept AS (
    SELECT store_id, item_id, price, fact_sales, (price * 100)::DOUBLE AS cents,
           median(cents) OVER (PARTITION BY store_id, item_id) AS middle
    FROM prices
    WHERE periodicity = 'weekly'
    QUALIFY cents BETWEEN middle / 2 AND middle * 2
), centred AS (
    SELECT *, ln(price) - avg(ln(price)) OVER listing AS x, ln(fact_sales) - avg(ln(fact_sales)) OVER listing AS y
    FROM kept
    WINDOW listing AS (PARTITION BY store_id, item_id)
)
SELECT item_id, count(*) AS price_count, count(DISTINCT store_id) AS store_count,
       if(abs(sum(x * y) / sum(x * x)) < 1e-9, 0, sum(x * y) / sum(x * x)) AS elasticity
FROM centred
GROUP BY item_id
HAVING price_count >= 20 AND count(DISTINCT (store_id, price)) > store_count
