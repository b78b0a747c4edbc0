-- Every delivered line but the headers, with its readable fields and its status.
WITH cut AS (
    SELECT *, regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^",][^,]*|)', 1) AS pieces
    FROM payment_lines
    WHERE raw_line IS DISTINCT FROM 'transaction_id,timestamp,sender_upi,receiver_upi,amount,bank,category,hour_of_day,'
        || 'is_weekend,new_device,location_mismatch,velocity_1hr,prior_fraud_flag,failure_count_24hr,is_fraud'
), unquoted AS (
    SELECT *, [nullif(if(p LIKE '"%', replace(p[2:-2], '""', '"'), p), '') FOR p IN pieces] AS texts FROM cut
), counted AS (
    SELECT *, [if(regexp_full_match(t, '[0-9]+'), TRY_CAST(t AS INTEGER), NULL) FOR t IN texts] AS integers
    FROM unquoted
)
SELECT
    line_id,
    delivered_at,
    texts[1] AS transaction_id,
    if(
        regexp_full_match(texts[2], '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d') AND texts[2] >= '0001',
        try_strptime(texts[2], '%Y-%m-%d %H:%M:%S'),
        NULL
    ) AS txn_ts,
    texts[3] AS sender_upi,
    texts[4] AS receiver_upi,
    if(regexp_full_match(texts[5], '\d+(\.\d\d?)?'), TRY_CAST(texts[5] AS DOUBLE), NULL) AS amount,
    texts[6] AS bank,
    texts[7] AS category,
    integers[8] AS hour_of_day,
    integers[9] AS is_weekend,
    integers[10] AS new_device,
    integers[11] AS location_mismatch,
    integers[12] AS velocity_1hr,
    integers[13] AS prior_fraud_flag,
    integers[14] AS failure_count_24hr,
    integers[15] AS is_fraud,
    CASE
        WHEN raw_line IS NULL OR len(pieces) != 15 OR array_to_string(pieces, ',') != raw_line THEN 'bad_shape'
        WHEN transaction_id IS NULL THEN 'bad_id'
        WHEN txn_ts IS NULL THEN 'bad_time'
        WHEN coalesce(amount, 0) = 0 THEN 'bad_amount'
        WHEN coalesce(hour_of_day, 24) > 23 THEN 'bad_hour'
        WHEN coalesce(is_fraud, 2) > 1 THEN 'bad_label'
        WHEN list_count(texts[9:14]) > list_count(integers[9:14]) THEN 'bad_signal'
        ELSE 'ok'
    END AS status
FROM counted
