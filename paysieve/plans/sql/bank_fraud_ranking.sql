SELECT
    bank,
    sum(cents * is_fraud) / 100 AS total_fraud_amount,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    (20000 * fraud_count + count(*)) // (2 * count(*)) / 100 AS fraud_rate_pct,
    CAST(rank() OVER (ORDER BY sum(cents * is_fraud) DESC) AS INTEGER) AS rnk
FROM {payments_in_cents}
GROUP BY bank
ORDER BY rnk
