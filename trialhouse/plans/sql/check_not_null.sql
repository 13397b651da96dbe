-- NULL rows of the eleven NOT NULL columns of the staged model.
SELECT 'dim_phase' AS table_name, 'phase_id' AS column_name, count(*) FILTER (WHERE phase_id IS NULL) AS null_rows FROM s_phase
UNION ALL
SELECT 'dim_study_type' AS table_name, 'study_type_id' AS column_name, count(*) FILTER (WHERE study_type_id IS NULL) AS null_rows FROM s_study_type
UNION ALL
SELECT 'dim_country' AS table_name, 'country_id' AS column_name, count(*) FILTER (WHERE country_id IS NULL) AS null_rows FROM s_country
UNION ALL
SELECT 'dim_condition' AS table_name, 'condition_id' AS column_name, count(*) FILTER (WHERE condition_id IS NULL) AS null_rows FROM s_condition
UNION ALL
SELECT 'dim_intervention' AS table_name, 'intervention_id' AS column_name, count(*) FILTER (WHERE intervention_id IS NULL) AS null_rows FROM s_intervention
UNION ALL
SELECT 'fact_trial' AS table_name, 'trial_id' AS column_name, count(*) FILTER (WHERE trial_id IS NULL) AS null_rows FROM s_trial
UNION ALL
SELECT 'bridge_trial_condition' AS table_name, 'trial_condition_id' AS column_name, count(*) FILTER (WHERE trial_condition_id IS NULL) AS null_rows FROM s_trial_condition
UNION ALL
SELECT 'bridge_trial_intervention' AS table_name, 'trial_intervention_id' AS column_name, count(*) FILTER (WHERE trial_intervention_id IS NULL) AS null_rows FROM s_trial_intervention
UNION ALL
SELECT 'bridge_trial_country' AS table_name, 'trial_country_id' AS column_name, count(*) FILTER (WHERE trial_country_id IS NULL) AS null_rows FROM s_trial_country
UNION ALL
SELECT 'fact_trial' AS table_name, 'nct_number' AS column_name, count(*) FILTER (WHERE nct_number IS NULL) AS null_rows FROM s_trial
UNION ALL
SELECT 'dim_country' AS table_name, 'country_name' AS column_name, count(*) FILTER (WHERE country_name IS NULL) AS null_rows FROM s_country
