SELECT
    transaction_id,
    bank,
    category,
    CAST(dense_rank() OVER (ORDER BY coalesce(bank, 'nan')) - 1 AS INTEGER) AS bank_enc,
    CAST(dense_rank() OVER (ORDER BY coalesce(category, 'nan')) - 1 AS INTEGER) AS category_enc
FROM payments
