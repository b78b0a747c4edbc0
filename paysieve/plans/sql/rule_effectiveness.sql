WITH subjects AS (
    SELECT * FROM payments
), hits AS (
    SELECT unnest(if(len(rules_met) = 0, [0], rules_met)) AS n, len(rules_met) <= 1 AS sole, is_fraud
    FROM {with_explanation}
)
SELECT
    CAST(n AS INTEGER) AS rule_no,
    count(is_fraud) AS hit_count,
    count(*) FILTER (is_fraud = 1) AS fraud_hits,
    count(*) FILTER (is_fraud = 1 AND sole) AS sole_fraud_hits,
    fraud_hits / greatest(hit_count, 1) AS precision,
    fraud_hits / (SELECT greatest(sum(is_fraud), 1) FROM payments) AS recall
FROM range(10) AS numbers(n) LEFT JOIN hits USING (n)
GROUP BY n
