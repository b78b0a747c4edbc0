WITH subjects AS (
    SELECT *, CAST(hour(attempted_at) AS INTEGER) AS hour_of_day, if(isodow(attempted_at) >= 6, 1, 0) AS is_weekend
    FROM (SELECT DISTINCT * FROM payment_attempts)
    JOIN {sender_velocity} USING (attempt_id)
    JOIN {sender_failures} USING (attempt_id)
    JOIN {sender_prior_fraud} USING (attempt_id)
)
SELECT
    attempt_id, hour_of_day, is_weekend, new_device, location_mismatch,
    velocity_1hr, prior_fraud_flag, failure_count_24hr, risk_score
FROM {with_rule_features}
