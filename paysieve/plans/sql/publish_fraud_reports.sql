WITH totals (report, row_count, total) AS (
    SELECT 'fraud_summary', count(*), sum(total_fraud) FROM {fraud_summary}
    UNION ALL SELECT 'fraud_by_hour', count(*), sum(fraud_count) FROM {fraud_by_hour}
    UNION ALL SELECT 'high_risk_senders', count(*), sum(fraud_count) FROM {high_risk_senders}
    UNION ALL SELECT 'rolling_fraud_rate', count(*), sum(daily_fraud) FROM {rolling_fraud_rate}
    UNION ALL SELECT 'category_bank_heatmap', count(*), sum(fraud_txns) FROM {category_bank_heatmap}
    UNION ALL SELECT 'rfm_tile_leaders', count(*), sum(frequency) FROM {rfm_tile_leaders}
    UNION ALL SELECT 'anomaly_flags', count(*), sum(is_fraud) FROM {anomaly_flags}
    UNION ALL SELECT 'false_negatives', count(*), sum(actual_label) FROM {false_negatives}
    UNION ALL SELECT 'bank_fraud_ranking', count(*), sum(fraud_count) FROM {bank_fraud_ranking}
)
SELECT report, row_count, CAST(coalesce(total, 0) AS BIGINT) AS control_total FROM totals
