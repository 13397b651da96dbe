-- Distinct trial and intervention-category links.
, pairs AS (
    SELECT DISTINCT ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id,
        ('0x' || substr(md5(category), 1, 15))::BIGINT AS intervention_id
    FROM intervention_items WHERE nct_number IS NOT NULL
)
SELECT ('0x' || substr(md5(trial_id::VARCHAR || ':' || intervention_id::VARCHAR), 1, 15))::BIGINT AS trial_intervention_id,
    trial_id, intervention_id
FROM pairs
