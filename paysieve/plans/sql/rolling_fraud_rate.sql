WITH daily AS (
    SELECT CAST(txn_ts AS DATE) AS txn_date, count(*) AS daily_txns, count(*) FILTER (is_fraud = 1) AS daily_fraud
    FROM payments
    GROUP BY ALL
)
SELECT
    *,
    (20000 * sum(daily_fraud) OVER seven_rows + sum(daily_txns) OVER seven_rows)
        // (2 * sum(daily_txns) OVER seven_rows) / 100 AS rolling_7d_fraud_rate_pct,
    CAST(sum(daily_txns) OVER so_far AS BIGINT) AS cumulative_txns,
    CAST(sum(daily_fraud) OVER so_far AS BIGINT) AS cumulative_fraud
FROM daily
WINDOW so_far AS (ORDER BY txn_date), seven_rows AS (ORDER BY txn_date ROWS 6 PRECEDING)
ORDER BY txn_date
