SELECT
    category,
    bank,
    count(*) AS txns,
    count(*) FILTER (is_fraud = 1) AS fraud_txns,
    (20000 * fraud_txns + txns) // (2 * txns) / 100 AS fraud_pct,
    (2 * sum(cents) + txns) // (2 * txns) / 100 AS avg_amount
FROM {payments_in_cents}
GROUP BY category, bank
ORDER BY fraud_pct DESC, category NULLS LAST, bank NULLS LAST
LIMIT 30
