SELECT
    is_fraud,
    if(is_fraud = 1, 'Fraud', 'Legit') AS class_name,
    count(*) AS txn_count,
    count(*) / sum(count(*)) OVER () AS class_share,
    sum(count(*)) OVER () / (count(*) OVER () * count(*)) AS class_weight
FROM payments
GROUP BY is_fraud
