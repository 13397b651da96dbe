-- Days from start to completion of current versions having both.
SELECT trial_id, nct_number, CAST(completed_at - started_at AS INTEGER) AS duration_days
FROM latest WHERE started_at IS NOT NULL AND completed_at IS NOT NULL
