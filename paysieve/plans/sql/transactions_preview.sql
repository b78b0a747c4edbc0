SELECT * FROM payments ORDER BY transaction_id LIMIT 5
