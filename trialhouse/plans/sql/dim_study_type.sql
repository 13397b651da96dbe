-- Distinct study-type labels with their keys.
SELECT DISTINCT ('0x' || substr(md5(study_type), 1, 15))::BIGINT AS study_type_id, study_type AS study_type_name
FROM clean WHERE study_type IS NOT NULL
