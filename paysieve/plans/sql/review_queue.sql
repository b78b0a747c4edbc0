WITH subjects AS (
    SELECT *
    FROM payments
    JOIN (SELECT transaction_id, max(fraud_probability) AS top_probability FROM predictions GROUP BY ALL)
        USING (transaction_id)
    WHERE top_probability >= 0.7
)
SELECT
    transaction_id,
    bank,
    row_number() OVER (PARTITION BY bank ORDER BY top_probability DESC, amount DESC, transaction_id) AS queue_no,
    top_probability,
    amount,
    risk_segment,
    explanation
FROM {with_explanation} LEFT JOIN {rfm_segments} USING (sender_upi)
