WITH training AS (
    SELECT feature, avg(value) AS train_mean, stddev_pop(value) AS train_std
    -- A row of nulls keeps all features in the result when there are no payments.
    FROM (SELECT * FROM {feature_matrix} UNION ALL BY NAME SELECT 'N/A' AS transaction_id)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (transaction_id, is_fraud))))
    GROUP BY feature
), serving AS (
    SELECT feature, avg(value) AS serving_mean, stddev_pop(value) AS serving_std
    FROM {request_features} UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (request_id, status, transaction_id))))
    GROUP BY feature
)
SELECT *, (serving_mean - train_mean) / if(train_std = 0, 1, train_std) AS mean_shift
FROM training LEFT JOIN serving USING (feature)
