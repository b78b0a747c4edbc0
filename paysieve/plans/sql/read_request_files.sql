WITH documents AS (
    SELECT
        file_id,
        TRY_CAST(json_text AS JSON) AS root,
        CASE
            WHEN json_type(root) = 'ARRAY' THEN json_extract(root, '$[*]')
            WHEN json_type(root, '$.transactions') = 'ARRAY' THEN json_extract(root, '$.transactions[*]')
            WHEN json_type(root) = 'OBJECT' AND NOT json_exists(root, '$.transactions') THEN [root]
        END AS elements
    FROM request_files
), raw_requests AS (
    SELECT file_id, CAST(generate_subscripts(elements, 1) AS INTEGER) AS request_no, unnest(elements) AS request
    FROM documents
), requests AS (
    SELECT * FROM {with_request_fields}
)
SELECT * FROM requests WHERE status = 'ok'
UNION ALL BY NAME
SELECT file_id, request_no, status FROM requests WHERE status != 'ok'
UNION ALL BY NAME
SELECT file_id, 0 AS request_no, 'bad_file' AS status FROM documents WHERE elements IS NULL
