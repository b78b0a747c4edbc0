WITH winners AS (
    SELECT * EXCLUDE (line_id, delivered_at, status), line_id AS source_line_id
    FROM {parsed_payment_lines}
    WHERE status = 'ok'
    QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC, line_id DESC) = 1
)
SELECT *, if(transaction_id IN (SELECT transaction_id FROM payments), 'updated', 'inserted') AS merge_action
FROM winners
UNION ALL
SELECT *, NULL, 'kept' FROM payments ANTI JOIN winners USING (transaction_id)
