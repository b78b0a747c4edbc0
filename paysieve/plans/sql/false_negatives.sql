SELECT
    transaction_id, amount, sender_upi, hour_of_day, velocity_1hr,
    1 AS actual_label, 0 AS predicted_label, fraud_probability
FROM {labelled_predictions}
WHERE is_fraud > predicted_fraud
ORDER BY amount DESC, transaction_id
