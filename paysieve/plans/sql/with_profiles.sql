-- Each payment's row of `profiles`, or the neutral values.
SELECT
    transaction_id,
    risk_segment IS NOT NULL AS has_profile,
    coalesce(rfm_total, (SELECT median(rfm_total) FROM profiles), 6) AS rfm_total,
    risk_segment,
    CASE risk_segment WHEN 'Low' THEN 0 WHEN 'High' THEN 2 ELSE 1 END AS risk_segment_enc
FROM payments LEFT JOIN profiles USING (sender_upi)
