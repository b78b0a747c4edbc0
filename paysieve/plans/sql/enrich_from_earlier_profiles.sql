WITH earlier AS (
    SELECT * FROM payments WHERE txn_ts < TIMESTAMP '2025-04-01'
), profiles AS (
    WITH payments AS (SELECT * FROM earlier)
    SELECT * FROM {rfm_segments}
)
SELECT * FROM {with_profiles}
