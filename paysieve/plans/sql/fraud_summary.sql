SELECT
    count(*) AS total_transactions,
    count(*) FILTER (is_fraud = 1) AS total_fraud,
    (20000 * total_fraud + total_transactions) // nullif(2 * total_transactions, 0) / 100 AS fraud_rate_pct,
    sum(cents) FILTER (is_fraud = 1) / 100 AS total_fraud_amount,
    (2 * sum(cents) FILTER (is_fraud = 1) + total_fraud) // nullif(2 * total_fraud, 0) / 100 AS avg_fraud_amount
FROM {payments_in_cents}
