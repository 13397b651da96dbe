-- Foreign-key values of the staged model without parent.
SELECT 'fact_trial' AS child_table, 'study_type_id' AS child_column, study_type_id AS value, count(*) AS orphan_rows FROM s_trial x WHERE study_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_study_type y WHERE y.study_type_id = x.study_type_id) GROUP BY study_type_id
UNION ALL
SELECT 'fact_trial' AS child_table, 'phase_id' AS child_column, phase_id AS value, count(*) AS orphan_rows FROM s_trial x WHERE phase_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_phase y WHERE y.phase_id = x.phase_id) GROUP BY phase_id
UNION ALL
SELECT 'bridge_trial_condition' AS child_table, 'trial_id' AS child_column, trial_id AS value, count(*) AS orphan_rows FROM s_trial_condition x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_trial y WHERE y.trial_id = x.trial_id) GROUP BY trial_id
UNION ALL
SELECT 'bridge_trial_condition' AS child_table, 'condition_id' AS child_column, condition_id AS value, count(*) AS orphan_rows FROM s_trial_condition x WHERE condition_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_condition y WHERE y.condition_id = x.condition_id) GROUP BY condition_id
UNION ALL
SELECT 'bridge_trial_intervention' AS child_table, 'trial_id' AS child_column, trial_id AS value, count(*) AS orphan_rows FROM s_trial_intervention x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_trial y WHERE y.trial_id = x.trial_id) GROUP BY trial_id
UNION ALL
SELECT 'bridge_trial_intervention' AS child_table, 'intervention_id' AS child_column, intervention_id AS value, count(*) AS orphan_rows FROM s_trial_intervention x WHERE intervention_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_intervention y WHERE y.intervention_id = x.intervention_id) GROUP BY intervention_id
UNION ALL
SELECT 'bridge_trial_country' AS child_table, 'trial_id' AS child_column, trial_id AS value, count(*) AS orphan_rows FROM s_trial_country x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_trial y WHERE y.trial_id = x.trial_id) GROUP BY trial_id
UNION ALL
SELECT 'bridge_trial_country' AS child_table, 'country_id' AS child_column, country_id AS value, count(*) AS orphan_rows FROM s_trial_country x WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM s_country y WHERE y.country_id = x.country_id) GROUP BY country_id
