-- The rows of `subjects` with the numbers and the messages of the explanation rules they meet.
WITH tested AS (
    SELECT *, [
        if(amount > 40000, 'High-value transaction (>₹40,000)', NULL),
        if(hour_of_day < 4, 'Initiated during late-night hours (00:00–04:00)', NULL),
        if(new_device != 0, 'New/unrecognised device used', NULL),
        if(location_mismatch != 0, 'Location mismatch detected', NULL),
        if(prior_fraud_flag != 0, 'Sender account has prior fraud flag', NULL),
        if(velocity_1hr >= 10, printf('High transaction velocity (%d txns/hr)', velocity_1hr), NULL),
        if(failure_count_24hr >= 3, printf('Multiple recent failures (%d in 24hr)', failure_count_24hr), NULL),
        if(suspicious_upi_pattern = 1, 'Suspicious UPI ID pattern detected (regex match)', NULL),
        if(amount < 10, 'Micro-transaction — possible card/account testing', NULL)
    ] AS messages
    FROM {with_rule_features}
)
SELECT
    *,
    [n FOR n IN range(1, 10) IF messages[n] IS NOT NULL] AS rules_met,
    if(
        list_count(messages) = 0,
        ['No dominant fraud signals; model flagged via combined risk score'],
        [message FOR message IN messages IF message IS NOT NULL]
    ) AS explanation
FROM tested
