SELECT
    hour_of_day,
    count(*) AS txn_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    (20000 * fraud_count + txn_count) // (2 * txn_count) / 100 AS fraud_rate_pct
FROM payments
GROUP BY hour_of_day
ORDER BY fraud_rate_pct DESC, hour_of_day
