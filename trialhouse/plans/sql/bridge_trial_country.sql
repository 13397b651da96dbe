-- Distinct trial and country links; empty site items give none.
, pairs AS (
    SELECT DISTINCT ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id,
        ('0x' || substr(md5(country), 1, 15))::BIGINT AS country_id
    FROM site_items WHERE nct_number IS NOT NULL AND country IS NOT NULL
)
SELECT ('0x' || substr(md5(trial_id::VARCHAR || ':' || country_id::VARCHAR), 1, 15))::BIGINT AS trial_country_id,
    trial_id, country_id
FROM pairs
