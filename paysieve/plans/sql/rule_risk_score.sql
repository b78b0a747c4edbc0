SELECT transaction_id, log_amount, is_micro_txn, is_high_value, is_late_night, risk_score
FROM {payment_rule_features}
