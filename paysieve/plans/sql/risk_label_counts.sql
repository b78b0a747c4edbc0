SELECT CAST(coalesce(sum(COLUMNS('total|_count')), 0) AS BIGINT)
FROM {stream_risk_label_counts}
