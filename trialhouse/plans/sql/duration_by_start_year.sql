-- Duration statistics per start year.
, d AS (
    SELECT year(started_at) AS start_year, CAST(completed_at - started_at AS INTEGER) AS days
    FROM latest WHERE started_at IS NOT NULL AND completed_at IS NOT NULL
)
SELECT CAST(start_year AS INTEGER) AS start_year, count(*) AS trials, min(days) AS min_days, max(days) AS max_days,
    avg(days)::DOUBLE AS mean_days, count(*) FILTER (WHERE days < 0) AS negative_trials
FROM d GROUP BY start_year
