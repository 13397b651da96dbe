-- The trial fact in registry-number order, NULL last, with positions.
SELECT CAST(row_number() OVER (ORDER BY nct_number ASC NULLS LAST) AS BIGINT) AS position, trial_id, nct_number
FROM typed
