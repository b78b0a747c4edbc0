WITH totals (section, row_count, total) AS (
    SELECT 'preview', count(*), sum(amount) FROM {transactions_preview}
    UNION ALL SELECT 'class_balance', count(*), sum(txn_count) FROM {class_balance}
    UNION ALL SELECT 'amount_histogram', count(*), sum(txn_count) FROM {amount_histogram}
    UNION ALL SELECT 'hourly_rate_vs_overall', count(*), sum(fraud_pct) FROM {hourly_rate_vs_overall}
    UNION ALL SELECT 'fraud_by_category', count(*), sum(fraud_pct) FROM {fraud_by_category}
    UNION ALL SELECT 'correlation_matrix', count(*), sum(correlation) FROM {correlation_matrix}
    UNION ALL SELECT 'rfm_describe', count(*), sum(mean) FROM {rfm_describe}
    UNION ALL SELECT 'rfm_histograms', count(*), sum(sender_count) FROM {rfm_histograms}
)
SELECT section, row_count, coalesce(total, 0) AS control_total FROM totals
