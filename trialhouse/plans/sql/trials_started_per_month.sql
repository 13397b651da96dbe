-- Current trials per start month and study type.
SELECT date_trunc('month', started_at)::DATE AS start_month, study_type AS study_type_name, count(*) AS trials
FROM latest WHERE started_at IS NOT NULL
GROUP BY 1, 2
