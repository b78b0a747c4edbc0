WITH points AS (
    SELECT measure, CAST(round(value * 100) AS HUGEINT) AS point FROM {profile_measures} WHERE measure != 'rfm_total'
), ranges AS (
    SELECT measure, if(min(point) = max(point), 50, 0) AS pad, min(point) - pad AS low, max(point) + pad AS high
    FROM points
    GROUP BY measure
)
SELECT
    measure,
    CAST(n AS INTEGER) AS bin_no,
    (40 * low + (n - 1) * (high - low)) / 4000 AS bin_start,
    (40 * low + n * (high - low)) / 4000 AS bin_end,
    count(*) FILTER (least(40 * (point - low) // (high - low) + 1, 40) = n) AS sender_count
FROM ranges JOIN points USING (measure), range(1, 41) AS numbers(n)
GROUP BY ALL
