SELECT
    risk_segment,
    count(DISTINCT sender_upi) AS sender_count,
    count(DISTINCT sender_upi) FILTER (is_fraud = 1) AS fraud_senders,
    count(*) AS txn_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    sum(cents * is_fraud) / 100 AS fraud_amount,
    (20000 * fraud_count + txn_count) // (2 * txn_count) / 100 AS fraud_rate_pct
FROM {payments_in_cents} JOIN {rfm_segments} USING (sender_upi)
GROUP BY risk_segment
