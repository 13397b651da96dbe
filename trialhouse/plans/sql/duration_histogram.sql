-- Durations in 30 equal-width bins between the shortest and longest.
, d AS (
    SELECT CAST(completed_at - started_at AS BIGINT) AS days
    FROM latest WHERE started_at IS NOT NULL AND completed_at IS NOT NULL
),
bounds AS (SELECT min(days) AS lo, max(days) AS hi FROM d),
binned AS (
    SELECT CASE WHEN hi = lo THEN 15 ELSE least((days - lo) * 30 // (hi - lo), 29) END AS bin
    FROM d, bounds
),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin)
SELECT CAST(b.bin AS INTEGER) AS bin, CAST(lo AS INTEGER) AS lo_days, CAST(hi AS INTEGER) AS hi_days,
    coalesce(c.n, 0) AS trial_count
FROM range(30) b(bin) CROSS JOIN bounds LEFT JOIN counts c ON c.bin = b.bin
WHERE lo IS NOT NULL
