WITH requests AS (
    SELECT *, TRY_CAST(payload AS JSON) AS request
    FROM {single_requests} JOIN (SELECT DISTINCT * FROM score_requests) USING (request_id)
    WHERE status = 'ok'
), keyed AS (
    SELECT
        *,
        if(json_type(request, '$.sender_upi') = 'VARCHAR', request ->> '$.sender_upi', NULL) AS sender,
        if(json_type(request, '$.bank') = 'VARCHAR', request ->> '$.bank', NULL) AS bank,
        if(json_type(request, '$.category') = 'VARCHAR', request ->> '$.category', NULL) AS category
    FROM requests
), profiles AS (
    SELECT
        sender_upi AS sender,
        rfm_total AS total,
        list_position(['Low', 'Medium', 'High'], risk_segment) - 1 AS segment
    FROM {rfm_segments}
), codes AS (
    SELECT * FROM {encode_categoricals}
)
SELECT
    request_id,
    total IS NOT NULL AS known_sender,
    if((request ->> '$.rfm_total') IS NULL, coalesce(total, 6), rfm_total) AS rfm_total,
    if((request ->> '$.risk_segment_enc') IS NULL, coalesce(segment, 1), risk_segment_enc) AS risk_segment_enc,
    if((request ->> '$.bank_enc') IS NULL, coalesce(bank_code, 0), bank_enc) AS bank_enc,
    if((request ->> '$.category_enc') IS NULL, coalesce(category_code, 0), category_enc) AS category_enc
FROM keyed
LEFT JOIN profiles USING (sender)
LEFT JOIN (SELECT DISTINCT coalesce(bank, 'nan') AS bank, bank_enc AS bank_code FROM codes) USING (bank)
LEFT JOIN (SELECT DISTINCT coalesce(category, 'nan') AS category, category_enc AS category_code FROM codes)
    USING (category)
