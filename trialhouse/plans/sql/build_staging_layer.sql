-- Row counts of the ten staging tables.
SELECT 'stg_study_type' AS table_name, count(*) AS row_count FROM s_study_type
UNION ALL
SELECT 'stg_phase' AS table_name, count(*) AS row_count FROM s_phase
UNION ALL
SELECT 'lst_conditions' AS table_name, count(*) AS row_count FROM (SELECT DISTINCT source_condition, condition FROM condition_items)
UNION ALL
SELECT 'stg_condition' AS table_name, count(*) AS row_count FROM s_condition
UNION ALL
SELECT 'stg_intervention' AS table_name, count(*) AS row_count FROM s_intervention
UNION ALL
SELECT 'stg_country' AS table_name, count(*) AS row_count FROM s_country
UNION ALL
SELECT 'stg_trial' AS table_name, count(*) AS row_count FROM typed
UNION ALL
SELECT 'stg_trial_condition' AS table_name, count(*) AS row_count FROM s_trial_condition
UNION ALL
SELECT 'stg_trial_intervention' AS table_name, count(*) AS row_count FROM s_trial_intervention
UNION ALL
SELECT 'stg_trial_country' AS table_name, count(*) AS row_count FROM s_trial_country
