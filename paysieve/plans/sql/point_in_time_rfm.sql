SELECT
    transaction_id,
    (epoch_us(txn_ts) - max(epoch_us(txn_ts)) FILTER (sender_upi IS NOT NULL) OVER history)
        // 86400000000 AS prior_recency,
    count(sender_upi) OVER history AS prior_frequency,
    coalesce(sum(cents) FILTER (sender_upi IS NOT NULL) OVER history, 0) / 100 AS prior_monetary
FROM {payments_in_cents}
WINDOW history AS (PARTITION BY sender_upi ORDER BY epoch_us(txn_ts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
