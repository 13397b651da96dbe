-- Intervention categories with the most completed current trials.
, pairs AS (
    SELECT DISTINCT ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id, category AS intervention_name
    FROM intervention_items WHERE nct_number IS NOT NULL
),
counts AS (
    SELECT intervention_name, count(*) AS trial_count
    FROM pairs WHERE trial_id IN (SELECT trial_id FROM latest WHERE completed_at IS NOT NULL)
    GROUP BY intervention_name
)
SELECT CAST(row_number() OVER (ORDER BY trial_count DESC, intervention_name) AS INTEGER) AS rank,
    intervention_name, trial_count
FROM counts ORDER BY trial_count DESC, intervention_name LIMIT 10
