-- Version history of each trial with validity intervals.
, v AS (
    SELECT nct_number, file_id, landed_at, last_update_posted_at AS stamp
    FROM (SELECT DISTINCT * FROM typed WHERE nct_number IS NOT NULL)
)
SELECT nct_number, file_id, CAST(row_number() OVER w AS INTEGER) AS version_no, stamp AS valid_from,
    lead(stamp) OVER w AS valid_to, row_number() OVER w = count(*) OVER (PARTITION BY nct_number) AS is_current
FROM v
WINDOW w AS (PARTITION BY nct_number ORDER BY stamp ASC NULLS FIRST, landed_at, file_id)
