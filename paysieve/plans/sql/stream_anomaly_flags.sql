WITH tagged AS (
    SELECT transaction_id, sender_upi, amount, txn_ts, is_fraud, unnest([
        if(
            regexp_matches(sender_upi, '(usr|anon|tmp|test|fake)[0-9]+[xzqXZQ]?@|^\p{Nd}{6,}@'),
            'suspicious_upi_pattern',
            NULL
        ),
        if(velocity_1hr >= 15 AND is_fraud = 0, 'high_velocity', NULL)
    ]) AS flag_reason
    FROM payments
)
SELECT * FROM tagged WHERE flag_reason IS NOT NULL
