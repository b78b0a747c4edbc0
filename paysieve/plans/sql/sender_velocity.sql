SELECT attempt_id, greatest(count(sender_upi) OVER last_hour, 1) AS velocity_1hr
FROM (SELECT DISTINCT * FROM payment_attempts)
WINDOW last_hour AS (PARTITION BY sender_upi ORDER BY attempted_at RANGE INTERVAL 1 HOUR PRECEDING)
