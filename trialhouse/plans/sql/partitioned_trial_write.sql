-- Current trials per start year, NULL start in its own group.
SELECT CAST(year(started_at) AS INTEGER) AS start_year, count(*) AS trials FROM latest GROUP BY 1
