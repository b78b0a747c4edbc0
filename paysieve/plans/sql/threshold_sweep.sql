WITH judged AS (
    SELECT *, CAST(n AS INTEGER) AS threshold_pct, fraud_probability >= n / 100 AS flagged
    FROM {labelled_predictions}, range(101) AS numbers(n)
    WHERE fraud_probability IS NOT NULL
)
SELECT
    model_used,
    threshold_pct,
    count(*) FILTER (is_fraud = 0 AND NOT flagged) AS tn,
    count(*) FILTER (is_fraud = 0 AND flagged) AS fp,
    count(*) FILTER (is_fraud = 1 AND NOT flagged) AS fn,
    count(*) FILTER (is_fraud = 1 AND flagged) AS tp,
    tp / greatest(tp + fp, 1) AS precision,
    tp / greatest(tp + fn, 1) AS recall,
    sum(if(flagged, 0, cents * is_fraud)) / 100 AS missed_amount
FROM judged
GROUP BY model_used, threshold_pct
