-- uses: prices
WITH sold AS (
    SELECT periodicity, period_id, item_id, retailer, sum(value) AS value, sum(fact_sales) AS fact_sales
    FROM prices
    GROUP BY ALL
), compared AS (
    SELECT own.*, sum(rival.value)::DOUBLE / sum(rival.fact_sales)::DOUBLE AS rival_price
    FROM sold own JOIN sold rival USING (periodicity, period_id, item_id)
    WHERE own.retailer <> rival.retailer
    GROUP BY ALL
)
SELECT periodicity, period_id, retailer, count(*) AS item_count, sum(value)::DOUBLE AS value,
       100 * sum(value)::DOUBLE / sum(fact_sales * rival_price) AS price_index
FROM compared
GROUP BY ALL
