-- Current trials starting on or after their completion.
SELECT trial_id, nct_number, started_at, completed_at, CAST(started_at - completed_at AS INTEGER) AS gap_days
FROM latest WHERE started_at IS NOT NULL AND completed_at IS NOT NULL AND started_at >= completed_at
