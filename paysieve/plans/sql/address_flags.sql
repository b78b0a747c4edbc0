SELECT transaction_id, sender_upi_valid, receiver_upi_valid, suspicious_upi_pattern, numeric_heavy_upi
FROM {payment_rule_features}
