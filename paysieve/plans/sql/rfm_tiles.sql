-- Every sender's scores by equal-count quarters.
WITH senders AS (
    SELECT
        sender_upi,
        CAST(max(CAST(last_txn_ts AS DATE)) OVER () - CAST(last_txn_ts AS DATE) AS INTEGER) AS recency_days,
        txn_count AS frequency,
        total_amount AS monetary
    FROM {stream_sender_totals}
)
SELECT
    *,
    CAST(ntile(4) OVER (ORDER BY recency_days DESC, sender_upi NULLS LAST) AS INTEGER) AS r_score,
    CAST(ntile(4) OVER (ORDER BY frequency, sender_upi NULLS LAST) AS INTEGER) AS f_score,
    CAST(ntile(4) OVER (ORDER BY monetary, sender_upi NULLS LAST) AS INTEGER) AS m_score,
    r_score + f_score + m_score AS rfm_total,
    CASE WHEN rfm_total >= 10 THEN 'High Risk' WHEN rfm_total >= 6 THEN 'Medium Risk' ELSE 'Low Risk' END
        AS risk_segment
FROM senders
