WITH delays AS (
    SELECT
        CAST(date_trunc('month', txn_ts) AS DATE) AS month_start, is_fraud, CAST(round(amount * 100) AS BIGINT) AS cents,
        CAST(if(first_at < txn_ts, 0, (epoch_us(first_at) - epoch_us(txn_ts)) // 86400000000) AS INTEGER) AS delay_days
    FROM payments
    LEFT JOIN (SELECT transaction_id, min(labelled_at) AS first_at FROM label_arrivals GROUP BY ALL) USING (transaction_id)
)
SELECT
    month_start,
    step.delay_days,
    count(*) FILTER (paid.delay_days <= step.delay_days) AS known_count,
    count(*) FILTER (paid.delay_days <= step.delay_days AND is_fraud = 1) AS known_fraud,
    sum(cents * is_fraud) FILTER (paid.delay_days <= step.delay_days) / 100 AS known_fraud_amount,
    count(*) - known_count AS pending_count,
    (20000 * known_fraud + known_count) // (2 * known_count) / 100 AS fraud_rate_pct,
    known_fraud / nullif(count(paid.delay_days) FILTER (is_fraud = 1), 0) AS fraud_known_share
FROM (SELECT DISTINCT month_start, delay_days FROM delays WHERE delay_days IS NOT NULL) step
JOIN delays paid USING (month_start)
GROUP BY month_start, step.delay_days
