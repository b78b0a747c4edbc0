SELECT
    attempt_id,
    if(
        sender_upi IS NOT NULL
            AND min(attempted_at) FILTER (is_fraud = 1) OVER (PARTITION BY sender_upi) < attempted_at,
        1,
        0
    ) AS prior_fraud_flag
FROM (SELECT DISTINCT * FROM payment_attempts)
