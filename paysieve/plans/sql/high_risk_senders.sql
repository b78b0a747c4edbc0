SELECT
    * EXCLUDE (last_txn_ts),
    (20000 * fraud_count + txn_count) // (2 * txn_count) / 100 AS fraud_rate_pct,
    percent_rank() OVER (ORDER BY fraud_amount) AS fraud_amount_percentile,
    rank() OVER (ORDER BY fraud_count DESC) AS fraud_rank
FROM {stream_sender_totals}
QUALIFY fraud_amount_percentile >= 0.95
ORDER BY fraud_amount DESC, sender_upi NULLS LAST
LIMIT 50
