-- uses: deviations
SELECT periodicity, period_id, store_id, item_id, code, COLUMNS('^(fact|mean)_price$')::DOUBLE,
       places::INT AS places, moved::DOUBLE AS corrected_price
FROM (
    SELECT *, try_cast(fact_price || 'E' || -places AS DECIMAL(38, 18)) AS moved
    FROM (SELECT *, unnest(range(-20, 28)) AS places FROM deviations)
)
WHERE moved BETWEEN 0.8 * mean_price AND 1.2 * mean_price
