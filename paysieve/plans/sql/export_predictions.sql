SELECT model_used, CAST(sum(COLUMNS('total|_count')) AS BIGINT)
FROM {stream_risk_label_counts}
GROUP BY model_used
