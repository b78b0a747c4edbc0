WITH aged AS (
    SELECT *, max(CAST(txn_ts AS DATE)) OVER () - CAST(txn_ts AS DATE) AS days_old FROM {payments_in_cents}
)
SELECT
    sender_upi,
    count(*) FILTER (days_old < 30) AS recent_count,
    count(*) FILTER (days_old >= 30) AS baseline_count,
    sum(cents) FILTER (days_old < 30) / 100 AS recent_amount,
    sum(cents) FILTER (days_old >= 30) / 100 AS baseline_amount,
    3 * recent_amount / baseline_amount AS spend_ratio
FROM aged JOIN {rfm_segments} USING (sender_upi)
WHERE risk_segment = 'High' AND days_old < 120
GROUP BY sender_upi
HAVING baseline_count > 0 AND recent_count >= baseline_count AND recent_amount >= baseline_amount
ORDER BY spend_ratio DESC
