SELECT transaction_id, model_used, scored_at, fraud_probability, predicted_fraud
FROM predictions
WHERE transaction_id != 'N/A'
QUALIFY row_number() OVER (
    PARTITION BY transaction_id, model_used
    ORDER BY scored_at DESC, predicted_fraud DESC, fraud_probability DESC NULLS LAST
) = 1
