WITH subjects AS (SELECT * FROM {single_requests} WHERE status = 'ok')
SELECT request_id, transaction_id, explanation FROM {with_explanation}
