SELECT hour_of_day, 100 * avg(is_fraud) AS fraud_pct, (SELECT 100 * avg(is_fraud) FROM payments) AS overall_fraud_pct
FROM payments
GROUP BY hour_of_day
ORDER BY hour_of_day
