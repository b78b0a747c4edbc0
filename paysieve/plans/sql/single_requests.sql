-- Each distinct single request with its status and fields.
WITH raw_requests AS (
    SELECT request_id, TRY_CAST(payload AS JSON) AS request FROM (SELECT DISTINCT * FROM score_requests)
)
SELECT * FROM {with_request_fields}
