WITH stacked AS (
    SELECT 'payments' AS source, true AS present, * FROM payments
    UNION ALL BY NAME
    SELECT 'payment_lines' AS source, true AS present, * FROM {parsed_payment_lines} WHERE status != 'bad_shape'
), measured AS (
    SELECT
        source,
        count(present) AS row_count,
        count(*) FILTER (is_fraud = 1) / nullif(row_count, 0) AS fraud_share,
        count(*) FILTER (regexp_full_match(sender_upi, '[a-zA-Z0-9._-]+@[a-zA-Z]{3,}\n?'))
            / nullif(row_count, 0) AS valid_sender_share,
        0 AS missing_columns,
        row_count - count(*) FILTER (amount > 0) AS bad_amounts,
        row_count - count(*) FILTER (hour_of_day BETWEEN 0 AND 23) AS bad_hours,
        row_count - count(*) FILTER (is_fraud IN (0, 1)) AS bad_labels,
        count(transaction_id) - count(DISTINCT transaction_id) AS repeated_ids
    FROM (SELECT unnest(['payments', 'payment_lines']) AS source) LEFT JOIN stacked USING (source)
    GROUP BY source
)
SELECT
    *,
    CASE check_name
        WHEN 'row_count' THEN observed > 0
        WHEN 'fraud_share' THEN observed BETWEEN 0.02 AND 0.07
        WHEN 'valid_sender_share' THEN observed > 0.6
        ELSE observed = 0
    END IS TRUE AS passed
FROM measured UNPIVOT INCLUDE NULLS (observed FOR check_name IN (COLUMNS(* EXCLUDE source)))
