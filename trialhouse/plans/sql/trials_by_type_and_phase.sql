-- Current trials per study type and phase, both named.
SELECT study_type AS study_type_name, phases AS phase_name, count(*) AS trial_count
FROM latest WHERE study_type IS NOT NULL AND phases IS NOT NULL
GROUP BY study_type, phases
