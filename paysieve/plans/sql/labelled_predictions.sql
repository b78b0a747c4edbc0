-- Each prediction beside its payment.
SELECT *, CAST(date_trunc('month', txn_ts) AS DATE) AS month_start
FROM predictions JOIN {payments_in_cents} USING (transaction_id)
