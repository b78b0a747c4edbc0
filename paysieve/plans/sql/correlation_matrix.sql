WITH wide AS (
    SELECT
        transaction_id, amount, hour_of_day, velocity_1hr, failure_count_24hr,
        new_device, location_mismatch, prior_fraud_flag, is_fraud
    FROM payments
    UNION ALL BY NAME
    -- A row of nulls keeps all pairs in the result when there are no payments.
    SELECT 'N/A' AS transaction_id
), cells AS (
    FROM wide UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE transaction_id)))
)
SELECT
    x.name AS column_x,
    y.name AS column_y,
    count(x.value + y.value) AS pair_count,
    nullif(corr(x.value, y.value), 'NaN') AS correlation
FROM cells AS x JOIN cells AS y USING (transaction_id)
GROUP BY ALL
