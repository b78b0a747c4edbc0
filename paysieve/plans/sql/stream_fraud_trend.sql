SELECT * FROM {rolling_fraud_rate}
