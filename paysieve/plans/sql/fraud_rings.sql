WITH RECURSIVE frauds AS (
    SELECT * FROM {payments_in_cents} WHERE is_fraud = 1 AND sender_upi != '' AND receiver_upi != ''
), links AS (
    SELECT DISTINCT unnest([sender_upi, receiver_upi]) AS address, unnest([receiver_upi, sender_upi]) AS other
    FROM frauds
), reached AS (
    SELECT address, address AS origin FROM links
    UNION
    SELECT other, origin FROM reached JOIN links USING (address) WHERE origin < other
), members AS (
    SELECT address, min(origin) AS ring_id FROM reached GROUP BY address
), rings AS (
    SELECT ring_id, count(*) AS ring_payments, sum(cents) / 100 AS ring_amount
    FROM frauds JOIN members ON address = sender_upi
    GROUP BY ring_id
)
SELECT address, ring_id, count(*) OVER (PARTITION BY ring_id) AS ring_size, ring_payments, ring_amount
FROM members JOIN rings USING (ring_id)
