SELECT
    receiver_upi,
    count(*) AS txn_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(DISTINCT sender_upi) FILTER (is_fraud = 1) AS fraud_senders,
    count(*) FILTER (suspicious_upi_pattern + numeric_heavy_upi > 0) AS flagged_count,
    sum(cents * is_fraud) / 100 AS fraud_amount,
    rank() OVER (ORDER BY sum(cents * is_fraud) DESC) AS fraud_amount_rank
FROM {payments_in_cents} JOIN {address_flags} USING (transaction_id)
WHERE receiver_upi != ''
GROUP BY receiver_upi
HAVING fraud_count > 0
