WITH earlier AS (
    SELECT * FROM payments WHERE txn_ts < (SELECT date_trunc('month', max(txn_ts)) FROM payments)
), previous AS (
    WITH payments AS (SELECT * FROM earlier)
    SELECT sender_upi, risk_segment AS previous_segment FROM {rfm_segments}
)
SELECT sender_upi, recency, frequency, monetary, rfm_total, risk_segment, previous_segment
FROM {rfm_segments} LEFT JOIN previous USING (sender_upi)
