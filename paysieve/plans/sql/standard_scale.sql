SELECT
    transaction_id,
    (COLUMNS(* EXCLUDE (transaction_id, is_fraud)) - avg(COLUMNS(* EXCLUDE (transaction_id, is_fraud))) OVER ())
        / coalesce(nullif(stddev_pop(COLUMNS(* EXCLUDE (transaction_id, is_fraud))) OVER (), 0), 1),
    is_fraud
FROM {feature_matrix}
