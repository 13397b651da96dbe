-- The five registry dates of every export row.
SELECT file_id, nct_number, started_at, primary_completed_at, completed_at, first_posted_at, last_update_posted_at
FROM typed
