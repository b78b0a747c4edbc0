WITH logs AS (
    SELECT is_fraud, ln(1 + amount) AS value FROM payments
), ranges AS (
    SELECT is_fraud, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS low, max(value) + pad AS high
    FROM logs
    GROUP BY is_fraud
), bins AS (
    SELECT
        is_fraud,
        CAST(n AS INTEGER) AS bin_no,
        low + (n - 1) * (high - low) / 50 AS bin_start,
        low + n * (high - low) / 50 AS bin_end
    FROM ranges, range(1, 51) AS numbers(n)
)
SELECT bins.*, count(value) AS txn_count
FROM bins LEFT JOIN logs
    ON logs.is_fraud = bins.is_fraud AND value >= bin_start AND (value < bin_end OR bin_no = 50)
GROUP BY ALL
