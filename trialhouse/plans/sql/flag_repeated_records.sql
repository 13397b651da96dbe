-- Groups of export rows equal in every column that occur more than once.
, groups AS (SELECT t.*, count(*) AS copies FROM trial_export t GROUP BY ALL)
SELECT file_id, nct_number, copies FROM groups WHERE copies > 1
