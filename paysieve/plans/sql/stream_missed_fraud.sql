SELECT transaction_id, amount, sender_upi, model_used, scored_at, fraud_probability
FROM {labelled_predictions}
WHERE is_fraud > predicted_fraud
