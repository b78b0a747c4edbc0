WITH senders AS (
    SELECT
        sender_upi,
        1 + (epoch_us((SELECT max(txn_ts) FROM payments)) - epoch_us(max(txn_ts))) // 86400000000 AS recency,
        count(*) AS frequency,
        CAST(sum(cents) AS BIGINT) AS cents
    FROM {payments_in_cents}
    WHERE sender_upi IS NOT NULL
    GROUP BY sender_upi
), edges AS (
    SELECT
        quantile_cont(recency, [0, 0.25, 0.5, 0.75, 1]) AS r,
        quantile_cont(frequency, [0, 0.25, 0.5, 0.75, 1]) AS f,
        quantile_cont(cents, [0, 0.25, 0.5, 0.75, 1]) AS m
    FROM senders
)
SELECT
    sender_upi,
    recency,
    frequency,
    cents / 100 AS monetary,
    CAST(if(list_unique(r) < 5, 2, 4 - len([e FOR e IN r[2:4] IF e < recency])) AS INTEGER) AS r_score,
    CAST(if(list_unique(f) < 5, 2, 1 + len([e FOR e IN f[2:4] IF e < frequency])) AS INTEGER) AS f_score,
    CAST(if(list_unique(m) < 5, 2, 1 + len([e FOR e IN m[2:4] IF e < cents])) AS INTEGER) AS m_score,
    r_score + f_score + m_score AS rfm_total,
    CASE WHEN rfm_total <= 5 THEN 'Low' WHEN rfm_total <= 9 THEN 'Medium' ELSE 'High' END AS risk_segment
FROM senders, edges
