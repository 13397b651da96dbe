-- The current-trials table after merging every delivery: the newest versions.
SELECT trial_id, nct_number, file_id, landed_at, started_at, primary_completed_at, completed_at, first_posted_at,
    last_update_posted_at, enrollment_count AS enrollment, study_type_id, phase_id, acronym, title
FROM latest
