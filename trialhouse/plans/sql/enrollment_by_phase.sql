-- Planned participants of current trials per study type and phase.
SELECT study_type AS study_type_name, phases AS phase_name, count(*) AS trials,
    count(enrollment_count) AS trials_with_enrollment, CAST(sum(enrollment_count) AS BIGINT) AS total_enrollment,
    avg(enrollment_count)::DOUBLE AS mean_enrollment, median(enrollment_count)::DOUBLE AS median_enrollment
FROM latest
GROUP BY study_type, phases
