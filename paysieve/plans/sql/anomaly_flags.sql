SELECT *
FROM {stream_anomaly_flags}
ORDER BY amount DESC, transaction_id, flag_reason
LIMIT 200
