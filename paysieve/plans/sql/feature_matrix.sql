WITH profiles AS (
    SELECT * FROM {rfm_segments}
), features AS (
    SELECT
        transaction_id, is_fraud,
        amount, hour_of_day, is_weekend, new_device, location_mismatch, velocity_1hr, prior_fraud_flag,
        failure_count_24hr, sender_upi_valid, receiver_upi_valid, log_amount, is_micro_txn, is_high_value,
        is_late_night, suspicious_upi_pattern, numeric_heavy_upi, risk_score, rfm_total, risk_segment_enc,
        bank_enc, category_enc
    FROM {payment_rule_features}
    JOIN {with_profiles} USING (transaction_id)
    JOIN {encode_categoricals} USING (transaction_id)
)
SELECT transaction_id, CAST(COLUMNS(* EXCLUDE (transaction_id, is_fraud)) AS DOUBLE), is_fraud
FROM features
