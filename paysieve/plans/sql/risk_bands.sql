SELECT
    transaction_id,
    model_used,
    scored_at,
    CAST(round(CAST(CAST(logged AS VARCHAR) AS DECIMAL(38, 30)), 4) AS DOUBLE) AS fraud_probability,
    CASE WHEN logged >= 0.7 THEN 'HIGH' WHEN logged >= 0.4 THEN 'MEDIUM' WHEN logged >= 0 THEN 'LOW' END AS risk_label,
    CAST(logged >= 0.7 AS INTEGER) AS predicted_fraud
FROM (SELECT transaction_id, model_used, scored_at, fraud_probability AS logged FROM predictions)
