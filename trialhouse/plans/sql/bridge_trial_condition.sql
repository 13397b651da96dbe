-- Distinct trial and canonical-condition links.
, pairs AS (
    SELECT DISTINCT ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id,
        ('0x' || substr(md5(condition), 1, 15))::BIGINT AS condition_id
    FROM condition_items WHERE nct_number IS NOT NULL
)
SELECT ('0x' || substr(md5(trial_id::VARCHAR || ':' || condition_id::VARCHAR), 1, 15))::BIGINT AS trial_condition_id,
    trial_id, condition_id
FROM pairs
