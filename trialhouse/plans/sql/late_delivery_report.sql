-- Deliveries that landed after newer ones, with their already outdated records.
, log AS (SELECT * FROM export_file_log WHERE snapshot_date IS NOT NULL),
newer AS (
    SELECT a.file_id, count(*) AS newer_before
    FROM log a JOIN log b ON b.snapshot_date > a.snapshot_date AND b.landed_at < a.landed_at
    GROUP BY a.file_id
),
r AS (SELECT file_id, nct_number, landed_at, last_update_posted_at FROM typed WHERE nct_number IS NOT NULL),
stale AS (
    SELECT r.file_id, count(*) AS n FROM r
    WHERE EXISTS (
        SELECT 1 FROM r r2
        WHERE r2.nct_number = r.nct_number AND r2.landed_at < r.landed_at AND r2.last_update_posted_at IS NOT NULL
          AND (r.last_update_posted_at IS NULL OR r2.last_update_posted_at > r.last_update_posted_at))
    GROUP BY r.file_id
)
SELECT l.file_id, l.file_name, l.snapshot_date, l.landed_at, n.newer_before, coalesce(s.n, 0) AS stale_records
FROM log l JOIN newer n USING (file_id) LEFT JOIN stale s USING (file_id)
