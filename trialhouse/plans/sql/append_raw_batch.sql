-- The raw table after appending every delivery once, with its batch number.
, deliveries AS (
    SELECT file_id, CAST(row_number() OVER (ORDER BY max(landed_at), file_id) AS INTEGER) AS batch_no
    FROM trial_export GROUP BY file_id
)
SELECT c.*, d.batch_no FROM clean c JOIN deliveries d USING (file_id)
