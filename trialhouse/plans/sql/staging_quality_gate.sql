-- The 29 checks on the staged model.
, checks AS (
SELECT 'dim_phase' AS table_name, 'phase_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT phase_id FROM s_phase WHERE phase_id IS NOT NULL GROUP BY phase_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_study_type' AS table_name, 'study_type_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT study_type_id FROM s_study_type WHERE study_type_id IS NOT NULL GROUP BY study_type_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_country' AS table_name, 'country_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT country_id FROM s_country WHERE country_id IS NOT NULL GROUP BY country_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_condition' AS table_name, 'condition_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT condition_id FROM s_condition WHERE condition_id IS NOT NULL GROUP BY condition_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_intervention' AS table_name, 'intervention_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT intervention_id FROM s_intervention WHERE intervention_id IS NOT NULL GROUP BY intervention_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fact_trial' AS table_name, 'trial_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT trial_id FROM s_trial WHERE trial_id IS NOT NULL GROUP BY trial_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'bridge_trial_condition' AS table_name, 'trial_condition_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT trial_condition_id FROM s_trial_condition WHERE trial_condition_id IS NOT NULL GROUP BY trial_condition_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'bridge_trial_intervention' AS table_name, 'trial_intervention_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT trial_intervention_id FROM s_trial_intervention WHERE trial_intervention_id IS NOT NULL GROUP BY trial_intervention_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'bridge_trial_country' AS table_name, 'trial_country_id' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT trial_country_id FROM s_trial_country WHERE trial_country_id IS NOT NULL GROUP BY trial_country_id HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'fact_trial' AS table_name, 'nct_number' AS column_name, 'unique' AS check_kind, (SELECT count(*) FROM (SELECT nct_number FROM s_trial WHERE nct_number IS NOT NULL GROUP BY nct_number HAVING count(*) > 1)) AS failures
UNION ALL
SELECT 'dim_phase', 'phase_id', 'not_null', (SELECT count(*) FROM s_phase WHERE phase_id IS NULL)
UNION ALL
SELECT 'dim_study_type', 'study_type_id', 'not_null', (SELECT count(*) FROM s_study_type WHERE study_type_id IS NULL)
UNION ALL
SELECT 'dim_country', 'country_id', 'not_null', (SELECT count(*) FROM s_country WHERE country_id IS NULL)
UNION ALL
SELECT 'dim_condition', 'condition_id', 'not_null', (SELECT count(*) FROM s_condition WHERE condition_id IS NULL)
UNION ALL
SELECT 'dim_intervention', 'intervention_id', 'not_null', (SELECT count(*) FROM s_intervention WHERE intervention_id IS NULL)
UNION ALL
SELECT 'fact_trial', 'trial_id', 'not_null', (SELECT count(*) FROM s_trial WHERE trial_id IS NULL)
UNION ALL
SELECT 'bridge_trial_condition', 'trial_condition_id', 'not_null', (SELECT count(*) FROM s_trial_condition WHERE trial_condition_id IS NULL)
UNION ALL
SELECT 'bridge_trial_intervention', 'trial_intervention_id', 'not_null', (SELECT count(*) FROM s_trial_intervention WHERE trial_intervention_id IS NULL)
UNION ALL
SELECT 'bridge_trial_country', 'trial_country_id', 'not_null', (SELECT count(*) FROM s_trial_country WHERE trial_country_id IS NULL)
UNION ALL
SELECT 'fact_trial', 'nct_number', 'not_null', (SELECT count(*) FROM s_trial WHERE nct_number IS NULL)
UNION ALL
SELECT 'dim_country', 'country_name', 'not_null', (SELECT count(*) FROM s_country WHERE country_name IS NULL)
UNION ALL
SELECT 'fact_trial', 'study_type_id', 'relationship', (SELECT count(*) FROM s_trial x WHERE study_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_study_type y WHERE y.study_type_id = x.study_type_id))
UNION ALL
SELECT 'fact_trial', 'phase_id', 'relationship', (SELECT count(*) FROM s_trial x WHERE phase_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_phase y WHERE y.phase_id = x.phase_id))
UNION ALL
SELECT 'bridge_trial_condition', 'trial_id', 'relationship', (SELECT count(*) FROM s_trial_condition x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_trial y WHERE y.trial_id = x.trial_id))
UNION ALL
SELECT 'bridge_trial_condition', 'condition_id', 'relationship', (SELECT count(*) FROM s_trial_condition x WHERE condition_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_condition y WHERE y.condition_id = x.condition_id))
UNION ALL
SELECT 'bridge_trial_intervention', 'trial_id', 'relationship', (SELECT count(*) FROM s_trial_intervention x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_trial y WHERE y.trial_id = x.trial_id))
UNION ALL
SELECT 'bridge_trial_intervention', 'intervention_id', 'relationship', (SELECT count(*) FROM s_trial_intervention x WHERE intervention_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_intervention y WHERE y.intervention_id = x.intervention_id))
UNION ALL
SELECT 'bridge_trial_country', 'trial_id', 'relationship', (SELECT count(*) FROM s_trial_country x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_trial y WHERE y.trial_id = x.trial_id))
UNION ALL
SELECT 'bridge_trial_country', 'country_id', 'relationship', (SELECT count(*) FROM s_trial_country x WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_country y WHERE y.country_id = x.country_id))
)
SELECT table_name, column_name, check_kind, failures, failures = 0 AS passed FROM checks
