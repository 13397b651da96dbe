-- Distinct registered trials.
SELECT count(DISTINCT trial_id) AS total_trials FROM typed
