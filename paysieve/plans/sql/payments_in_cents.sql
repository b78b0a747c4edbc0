-- The payments with their amounts in whole hundredths.
SELECT *, CAST(round(amount * 100) AS BIGINT) AS cents
FROM payments
