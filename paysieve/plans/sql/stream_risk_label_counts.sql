SELECT
    model_used,
    CAST(scored_at AS DATE) AS score_date,
    count(risk_label) AS total,
    count(*) FILTER (risk_label = 'HIGH') AS high_risk_count,
    count(*) FILTER (risk_label = 'MEDIUM') AS medium_risk_count,
    count(*) FILTER (risk_label = 'LOW') AS low_risk_count,
    count(*) FILTER (risk_label IS NULL) AS skipped_count
FROM {risk_bands}
GROUP BY ALL
