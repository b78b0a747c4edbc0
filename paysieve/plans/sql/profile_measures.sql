-- One row per sender and measure.
SELECT measure, value
FROM {rfm_segments} UNPIVOT (value FOR measure IN (recency, frequency, monetary, rfm_total))
