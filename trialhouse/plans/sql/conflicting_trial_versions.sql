-- Trials with two or more different contents under one update stamp.
, contents AS (
    SELECT c.*, count(*) AS n
    FROM (SELECT * EXCLUDE (file_id, landed_at) FROM clean WHERE nct_number IS NOT NULL) c
    GROUP BY ALL
)
SELECT nct_number, last_update_posted, count(*) AS versions, sum(n)::BIGINT AS rows
FROM contents
GROUP BY nct_number, last_update_posted
HAVING count(*) >= 2
