-- Share of each category's trials whose current version has a completion date.
, pairs AS (
    SELECT DISTINCT ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id, category AS intervention_name
    FROM intervention_items WHERE nct_number IS NOT NULL
)
SELECT p.intervention_name, count(*) AS trials, count(*) FILTER (WHERE l.completed_at IS NOT NULL) AS completed_trials,
    (count(*) FILTER (WHERE l.completed_at IS NOT NULL))::DOUBLE / count(*) AS completion_rate
FROM pairs p JOIN latest l ON p.trial_id = l.trial_id
GROUP BY p.intervention_name
