SELECT
    model_used,
    count(*) FILTER (is_fraud = 0 AND predicted_fraud = 0) AS tn,
    count(*) FILTER (is_fraud = 0 AND predicted_fraud = 1) AS fp,
    count(*) FILTER (is_fraud = 1 AND predicted_fraud = 0) AS fn,
    count(*) FILTER (is_fraud = 1 AND predicted_fraud = 1) AS tp,
    (20000 * (tp + tn) // count(*) + 1) // 2 / 10000 AS accuracy,
    coalesce((20000 * tp // nullif(tp + fp, 0) + 1) // 2 / 10000, 0) AS precision,
    coalesce((20000 * tp // nullif(tp + fn, 0) + 1) // 2 / 10000, 0) AS recall,
    coalesce((40000 * tp // nullif(2 * tp + fp + fn, 0) + 1) // 2 / 10000, 0) AS f1_score,
    (20000 * fn // nullif(fn + tp, 0) + 1) // 2 / 10000 AS false_negative_rate,
    (20000 * fp // nullif(fp + tn, 0) + 1) // 2 / 10000 AS false_positive_rate
FROM {labelled_predictions}
GROUP BY model_used
