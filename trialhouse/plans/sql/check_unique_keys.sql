-- Repeated values of the ten unique columns of the staged model.
SELECT 'dim_phase' AS table_name, 'phase_id' AS column_name, CAST(phase_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_phase WHERE phase_id IS NOT NULL GROUP BY phase_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_study_type' AS table_name, 'study_type_id' AS column_name, CAST(study_type_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_study_type WHERE study_type_id IS NOT NULL GROUP BY study_type_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_country' AS table_name, 'country_id' AS column_name, CAST(country_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_country WHERE country_id IS NOT NULL GROUP BY country_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_condition' AS table_name, 'condition_id' AS column_name, CAST(condition_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_condition WHERE condition_id IS NOT NULL GROUP BY condition_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_intervention' AS table_name, 'intervention_id' AS column_name, CAST(intervention_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_intervention WHERE intervention_id IS NOT NULL GROUP BY intervention_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_trial' AS table_name, 'trial_id' AS column_name, CAST(trial_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_trial WHERE trial_id IS NOT NULL GROUP BY trial_id HAVING count(*) > 1
UNION ALL
SELECT 'bridge_trial_condition' AS table_name, 'trial_condition_id' AS column_name, CAST(trial_condition_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_trial_condition WHERE trial_condition_id IS NOT NULL GROUP BY trial_condition_id HAVING count(*) > 1
UNION ALL
SELECT 'bridge_trial_intervention' AS table_name, 'trial_intervention_id' AS column_name, CAST(trial_intervention_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_trial_intervention WHERE trial_intervention_id IS NOT NULL GROUP BY trial_intervention_id HAVING count(*) > 1
UNION ALL
SELECT 'bridge_trial_country' AS table_name, 'trial_country_id' AS column_name, CAST(trial_country_id AS VARCHAR) AS value, count(*) AS occurrences FROM s_trial_country WHERE trial_country_id IS NOT NULL GROUP BY trial_country_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_trial' AS table_name, 'nct_number' AS column_name, CAST(nct_number AS VARCHAR) AS value, count(*) AS occurrences FROM s_trial WHERE nct_number IS NOT NULL GROUP BY nct_number HAVING count(*) > 1
