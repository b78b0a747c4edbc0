SELECT attempt_id, count(sender_upi) FILTER (lower(outcome) = 'failed') OVER last_day AS failure_count_24hr
FROM (SELECT DISTINCT * FROM payment_attempts)
WINDOW last_day AS (
    PARTITION BY sender_upi ORDER BY attempted_at
    RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING
)
