-- The rows of `raw_requests` with the status and the defaulted fields of their JSON `request`.
WITH extracted AS (
    SELECT *, json_extract(request, [
        '$.amount', '$.hour_of_day', '$.is_weekend', '$.new_device', '$.location_mismatch', '$.velocity_1hr',
        '$.prior_fraud_flag', '$.failure_count_24hr', '$.rfm_total', '$.risk_segment_enc', '$.bank_enc',
        '$.category_enc'
    ]) AS members
    FROM raw_requests
), converted AS (
    SELECT *, [
        CASE
            WHEN m IS NULL OR json_type(m) = 'NULL' THEN NULL
            WHEN json_type(m) = 'BOOLEAN' THEN if((m ->> '$') = 'true', 1, 0)
            WHEN json_type(m) IN ('BIGINT', 'UBIGINT', 'DOUBLE') OR regexp_full_match(m ->> '$', '-?\d+(\.\d+)?')
                THEN CAST(m ->> '$' AS DOUBLE)
            ELSE CAST('NaN' AS DOUBLE)
        END
        FOR m IN members
    ] AS numbers
    FROM extracted
)
SELECT
    * EXCLUDE (request, members, numbers),
    CASE
        WHEN json_type(request) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN numbers[1] <= -1
            OR list_bool_or([NOT isfinite(n) FOR n IN numbers])
            OR list_bool_or([trunc(n) NOT BETWEEN -2147483648 AND 2147483647 FOR n IN numbers[2:8] || numbers[10:12]])
            THEN 'bad_number'
        ELSE 'ok'
    END AS status,
    coalesce(request ->> '$.transaction_id', 'N/A') AS transaction_id,
    coalesce(request ->> '$.sender_upi', '') AS sender_upi,
    coalesce(request ->> '$.receiver_upi', '') AS receiver_upi,
    coalesce(numbers[1], 0) AS amount,
    coalesce(TRY_CAST(trunc(numbers[2]) AS INTEGER), 12) AS hour_of_day,
    coalesce(TRY_CAST(trunc(numbers[3]) AS INTEGER), 0) AS is_weekend,
    coalesce(TRY_CAST(trunc(numbers[4]) AS INTEGER), 0) AS new_device,
    coalesce(TRY_CAST(trunc(numbers[5]) AS INTEGER), 0) AS location_mismatch,
    coalesce(TRY_CAST(trunc(numbers[6]) AS INTEGER), 1) AS velocity_1hr,
    coalesce(TRY_CAST(trunc(numbers[7]) AS INTEGER), 0) AS prior_fraud_flag,
    coalesce(TRY_CAST(trunc(numbers[8]) AS INTEGER), 0) AS failure_count_24hr,
    coalesce(numbers[9], 6) AS rfm_total,
    coalesce(TRY_CAST(trunc(numbers[10]) AS INTEGER), 1) AS risk_segment_enc,
    coalesce(TRY_CAST(trunc(numbers[11]) AS INTEGER), 0) AS bank_enc,
    coalesce(TRY_CAST(trunc(numbers[12]) AS INTEGER), 0) AS category_enc
FROM converted
