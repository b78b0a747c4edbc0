WITH lines AS (
    SELECT * FROM {parsed_payment_lines}
), loaded AS (
    SELECT
        * EXCLUDE (delivered_at, status),
        if(regexp_full_match(sender_upi, '[a-zA-Z0-9._-]+@[a-zA-Z]{3,}\n?'), 1, 0) AS sender_upi_valid,
        if(regexp_full_match(receiver_upi, '[a-zA-Z0-9._-]+@[a-zA-Z]{3,}\n?'), 1, 0) AS receiver_upi_valid
    FROM lines
    WHERE status = 'ok'
)
SELECT * FROM (SELECT line_id, status FROM lines) LEFT JOIN loaded USING (line_id)
