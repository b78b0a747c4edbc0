SELECT
    sender_upi,
    count(*) AS txn_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    sum(cents) / 100 AS total_amount,
    sum(cents * is_fraud) / 100 AS fraud_amount,
    max(txn_ts) AS last_txn_ts
FROM {payments_in_cents}
GROUP BY sender_upi
