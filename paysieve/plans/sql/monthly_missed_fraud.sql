WITH latest AS (
    SELECT *
    FROM {labelled_predictions}
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id, model_used ORDER BY scored_at DESC, predicted_fraud DESC
    ) = 1
)
SELECT
    model_used,
    month_start,
    bank,
    count(*) AS scored_count,
    count(*) FILTER (is_fraud = 1) AS fraud_count,
    count(*) FILTER (is_fraud > predicted_fraud) AS missed_count,
    count(*) FILTER (is_fraud < predicted_fraud) AS false_alarm_count,
    sum(if(is_fraud > predicted_fraud, cents, 0)) / 100 AS missed_amount,
    missed_count / nullif(fraud_count, 0) AS miss_rate
FROM latest
GROUP BY model_used, month_start, bank
