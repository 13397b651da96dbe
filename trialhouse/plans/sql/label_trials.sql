-- Current trials with their study-type and phase names.
SELECT l.trial_id, l.nct_number, st.study_type_name, ph.phase_name
FROM latest l
LEFT JOIN (SELECT DISTINCT ('0x' || substr(md5(study_type), 1, 15))::BIGINT AS study_type_id, study_type AS study_type_name
           FROM clean WHERE study_type IS NOT NULL) st ON l.study_type_id = st.study_type_id
LEFT JOIN (SELECT DISTINCT ('0x' || substr(md5(phases), 1, 15))::BIGINT AS phase_id, phases AS phase_name
           FROM clean WHERE phases IS NOT NULL) ph ON l.phase_id = ph.phase_id
