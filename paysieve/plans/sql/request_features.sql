WITH subjects AS (
    SELECT * FROM {single_requests}
), features AS (
    SELECT
        request_id, transaction_id,
        amount, hour_of_day, is_weekend, new_device, location_mismatch, velocity_1hr, prior_fraud_flag,
        failure_count_24hr, sender_upi_valid, receiver_upi_valid, log_amount, is_micro_txn, is_high_value,
        is_late_night, suspicious_upi_pattern, numeric_heavy_upi, risk_score, rfm_total, risk_segment_enc,
        bank_enc, category_enc
    FROM {with_rule_features}
    WHERE status = 'ok'
)
SELECT request_id, status, transaction_id, CAST(COLUMNS(* EXCLUDE (request_id, status, transaction_id)) AS DOUBLE)
FROM (SELECT request_id, status FROM subjects) LEFT JOIN features USING (request_id)
