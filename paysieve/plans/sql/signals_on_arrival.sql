-- Each attempt's history signals and risk score from the attempts that had arrived by then, itself included.
WITH attempts AS (SELECT DISTINCT * FROM payment_attempts), history AS (
    SELECT
        own.attempt_id,
        greatest(1, count(*) FILTER (seen.attempted_at >= own.attempted_at - INTERVAL 1 HOUR)) AS velocity_1hr,
        count(*) FILTER (
            lower(seen.outcome) = 'failed' AND seen.attempted_at < own.attempted_at
            AND seen.attempted_at >= own.attempted_at - INTERVAL 24 HOURS
        ) AS failure_count_24hr,
        if(bool_or(seen.is_fraud = 1 AND seen.attempted_at < own.attempted_at), 1, 0) AS prior_fraud_flag
    FROM attempts own
    LEFT JOIN attempts seen
        ON seen.sender_upi = own.sender_upi AND seen.attempted_at <= own.attempted_at
        AND (seen.received_at, seen.attempt_id) <= (own.received_at, own.attempt_id)
    GROUP BY own.attempt_id
), subjects AS (
    SELECT *, CAST(hour(attempted_at) AS INTEGER) AS hour_of_day, if(isodow(attempted_at) >= 6, 1, 0) AS is_weekend
    FROM attempts JOIN history USING (attempt_id)
)
SELECT attempt_id, velocity_1hr, failure_count_24hr, prior_fraud_flag, risk_score FROM {with_rule_features}
