SELECT category, count(*) AS txn_count, 100 * avg(is_fraud) AS fraud_pct
FROM payments
WHERE category IS NOT NULL
GROUP BY category
ORDER BY fraud_pct
