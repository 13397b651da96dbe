-- One typed, keyed row per export row.
SELECT trial_id, nct_number, started_at, primary_completed_at, completed_at, first_posted_at,
    last_update_posted_at, interventions, enrollment_count AS enrollment, study_type_id, phase_id, acronym, title
FROM typed
