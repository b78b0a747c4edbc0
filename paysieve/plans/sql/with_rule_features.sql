-- The rows of `subjects` with null signals filled and the features of the row itself added.
WITH filled AS (
    SELECT * REPLACE (
        coalesce(is_weekend, 0) AS is_weekend,
        coalesce(new_device, 0) AS new_device,
        coalesce(location_mismatch, 0) AS location_mismatch,
        coalesce(velocity_1hr, 1) AS velocity_1hr,
        coalesce(prior_fraud_flag, 0) AS prior_fraud_flag,
        coalesce(failure_count_24hr, 0) AS failure_count_24hr
    )
    FROM subjects
)
SELECT
    *,
    if(regexp_full_match(sender_upi, '[a-zA-Z0-9._-]+@[a-zA-Z]{3,}\n?'), 1, 0) AS sender_upi_valid,
    if(regexp_full_match(receiver_upi, '[a-zA-Z0-9._-]+@[a-zA-Z]{3,}\n?'), 1, 0) AS receiver_upi_valid,
    CASE WHEN amount > -1 THEN ln(1 + amount) END AS log_amount,
    if(amount < 10, 1, 0) AS is_micro_txn,
    if(amount > 40000, 1, 0) AS is_high_value,
    if(hour_of_day BETWEEN 4 AND 22, 0, 1) AS is_late_night,
    if(regexp_matches(sender_upi, '^(usr|anon|tmp|test|fake)[0-9]+[xzq]?@', 'i'), 1, 0) AS suspicious_upi_pattern,
    if(regexp_matches(sender_upi, '^\p{Nd}{6,}@'), 1, 0) AS numeric_heavy_upi,
    2e0 * new_device + 2e0 * location_mismatch + 3e0 * prior_fraud_flag + 0.5e0 * failure_count_24hr
        + 1.5e0 * suspicious_upi_pattern + is_late_night + 0.3e0 * velocity_1hr AS risk_score
FROM filled
