WITH profiles AS (SELECT * FROM {rfm_segments})
SELECT
    own.* REPLACE (coalesce(sender_upi, '') AS sender_upi, coalesce(receiver_upi, '') AS receiver_upi),
    rfm_total,
    risk_segment_enc,
    bank_enc,
    category_enc,
    risk_segment
FROM {payment_rule_features} AS own
JOIN {with_profiles} USING (transaction_id)
JOIN {encode_categoricals} USING (transaction_id)
