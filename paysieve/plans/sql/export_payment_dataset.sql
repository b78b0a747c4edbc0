SELECT
    payments.* REPLACE (
        nullif(transaction_id, '') AS transaction_id,
        date_trunc('second', txn_ts) AS txn_ts,
        nullif(sender_upi, '') AS sender_upi,
        nullif(receiver_upi, '') AS receiver_upi,
        nullif(bank, '') AS bank,
        nullif(category, '') AS category
    ),
    sender_upi_valid,
    receiver_upi_valid
FROM payments JOIN {address_flags} USING (transaction_id)
