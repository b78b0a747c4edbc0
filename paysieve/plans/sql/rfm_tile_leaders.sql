SELECT *
FROM {rfm_tiles}
ORDER BY rfm_total DESC, sender_upi NULLS LAST
LIMIT 100
