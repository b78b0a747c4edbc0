SELECT
    attempt_id,
    sender_upi,
    attempted_at,
    count(*) OVER (PARTITION BY sender_upi ORDER BY attempted_at RANGE INTERVAL 1 HOUR PRECEDING) AS velocity_1hr
FROM (SELECT DISTINCT * FROM payment_attempts)
WHERE sender_upi IS NOT NULL AND received_at <= attempted_at + INTERVAL 24 HOURS
QUALIFY velocity_1hr >= 15
