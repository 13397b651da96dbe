-- Constraints each delivery, staged alone, would break in an empty production.
, f_study_type AS (
    SELECT DISTINCT file_id, ('0x' || substr(md5(study_type), 1, 15))::BIGINT AS study_type_id, study_type AS study_type_name FROM clean WHERE study_type IS NOT NULL
),
f_phase AS (
    SELECT DISTINCT file_id, ('0x' || substr(md5(phases), 1, 15))::BIGINT AS phase_id, phases AS phase_name FROM clean WHERE phases IS NOT NULL
),
f_condition AS (
    SELECT DISTINCT file_id, ('0x' || substr(md5(condition), 1, 15))::BIGINT AS condition_id, condition AS condition_name FROM condition_items
),
f_intervention AS (
    SELECT DISTINCT file_id, ('0x' || substr(md5(category), 1, 15))::BIGINT AS intervention_id, category AS intervention_name FROM intervention_items
),
f_country AS (
    SELECT DISTINCT file_id, ('0x' || substr(md5(coalesce(country, '')), 1, 15))::BIGINT AS country_id, country AS country_name FROM site_items
),
f_trial AS (
    SELECT file_id, trial_id, nct_number, study_type_id, phase_id FROM typed
),
f_trial_condition AS (
    SELECT file_id, ('0x' || substr(md5(trial_id::VARCHAR || ':' || condition_id::VARCHAR), 1, 15))::BIGINT AS trial_condition_id, trial_id, condition_id
    FROM (SELECT DISTINCT file_id, ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id, ('0x' || substr(md5(condition), 1, 15))::BIGINT AS condition_id
          FROM condition_items WHERE nct_number IS NOT NULL)
),
f_trial_intervention AS (
    SELECT file_id, ('0x' || substr(md5(trial_id::VARCHAR || ':' || intervention_id::VARCHAR), 1, 15))::BIGINT AS trial_intervention_id, trial_id, intervention_id
    FROM (SELECT DISTINCT file_id, ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id, ('0x' || substr(md5(category), 1, 15))::BIGINT AS intervention_id
          FROM intervention_items WHERE nct_number IS NOT NULL)
),
f_trial_country AS (
    SELECT file_id, ('0x' || substr(md5(trial_id::VARCHAR || ':' || country_id::VARCHAR), 1, 15))::BIGINT AS trial_country_id, trial_id, country_id
    FROM (SELECT DISTINCT file_id, ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id, ('0x' || substr(md5(country), 1, 15))::BIGINT AS country_id
          FROM site_items WHERE nct_number IS NOT NULL AND country IS NOT NULL)
),
violations AS (
SELECT file_id, 'primary_key' AS constraint_kind, 'phase' AS table_name, 'phase_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, phase_id, count(*) AS n FROM f_phase GROUP BY file_id, phase_id) WHERE phase_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'primary_key' AS constraint_kind, 'study_type' AS table_name, 'study_type_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, study_type_id, count(*) AS n FROM f_study_type GROUP BY file_id, study_type_id) WHERE study_type_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'primary_key' AS constraint_kind, 'country' AS table_name, 'country_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, country_id, count(*) AS n FROM f_country GROUP BY file_id, country_id) WHERE country_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'primary_key' AS constraint_kind, 'condition' AS table_name, 'condition_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, condition_id, count(*) AS n FROM f_condition GROUP BY file_id, condition_id) WHERE condition_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'primary_key' AS constraint_kind, 'intervention' AS table_name, 'intervention_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, intervention_id, count(*) AS n FROM f_intervention GROUP BY file_id, intervention_id) WHERE intervention_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'primary_key' AS constraint_kind, 'trial' AS table_name, 'trial_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, trial_id, count(*) AS n FROM f_trial GROUP BY file_id, trial_id) WHERE trial_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'primary_key' AS constraint_kind, 'trial_condition' AS table_name, 'trial_condition_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, trial_condition_id, count(*) AS n FROM f_trial_condition GROUP BY file_id, trial_condition_id) WHERE trial_condition_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'primary_key' AS constraint_kind, 'trial_intervention' AS table_name, 'trial_intervention_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, trial_intervention_id, count(*) AS n FROM f_trial_intervention GROUP BY file_id, trial_intervention_id) WHERE trial_intervention_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'primary_key' AS constraint_kind, 'trial_country' AS table_name, 'trial_country_id' AS column_name, sum(n) AS violations FROM (SELECT file_id, trial_country_id, count(*) AS n FROM f_trial_country GROUP BY file_id, trial_country_id) WHERE trial_country_id IS NULL OR n > 1 GROUP BY file_id
UNION ALL
SELECT file_id, 'foreign_key', 'trial', 'study_type_id', count(*) FROM f_trial x WHERE study_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f_study_type y WHERE y.file_id = x.file_id AND y.study_type_id = x.study_type_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'foreign_key', 'trial', 'phase_id', count(*) FROM f_trial x WHERE phase_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f_phase y WHERE y.file_id = x.file_id AND y.phase_id = x.phase_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'foreign_key', 'trial_condition', 'trial_id', count(*) FROM f_trial_condition x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f_trial y WHERE y.file_id = x.file_id AND y.trial_id = x.trial_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'foreign_key', 'trial_condition', 'condition_id', count(*) FROM f_trial_condition x WHERE condition_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f_condition y WHERE y.file_id = x.file_id AND y.condition_id = x.condition_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'foreign_key', 'trial_intervention', 'trial_id', count(*) FROM f_trial_intervention x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f_trial y WHERE y.file_id = x.file_id AND y.trial_id = x.trial_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'foreign_key', 'trial_intervention', 'intervention_id', count(*) FROM f_trial_intervention x WHERE intervention_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f_intervention y WHERE y.file_id = x.file_id AND y.intervention_id = x.intervention_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'foreign_key', 'trial_country', 'trial_id', count(*) FROM f_trial_country x WHERE trial_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f_trial y WHERE y.file_id = x.file_id AND y.trial_id = x.trial_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'foreign_key', 'trial_country', 'country_id', count(*) FROM f_trial_country x WHERE country_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM f_country y WHERE y.file_id = x.file_id AND y.country_id = x.country_id) GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'trial', 'nct_number', count(*) FROM f_trial WHERE nct_number IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'study_type', 'study_type_name', count(*) FROM f_study_type WHERE study_type_name IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'phase', 'phase_name', count(*) FROM f_phase WHERE phase_name IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'condition', 'condition_name', count(*) FROM f_condition WHERE condition_name IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'intervention', 'intervention_name', count(*) FROM f_intervention WHERE intervention_name IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'country', 'country_name', count(*) FROM f_country WHERE country_name IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'trial_condition', 'trial_id', count(*) FROM f_trial_condition WHERE trial_id IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'trial_condition', 'condition_id', count(*) FROM f_trial_condition WHERE condition_id IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'trial_intervention', 'trial_id', count(*) FROM f_trial_intervention WHERE trial_id IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'trial_intervention', 'intervention_id', count(*) FROM f_trial_intervention WHERE intervention_id IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'trial_country', 'trial_id', count(*) FROM f_trial_country WHERE trial_id IS NULL GROUP BY file_id
UNION ALL
SELECT file_id, 'not_null', 'trial_country', 'country_id', count(*) FROM f_trial_country WHERE country_id IS NULL GROUP BY file_id
)
SELECT file_id, constraint_kind, table_name, column_name, CAST(violations AS BIGINT) AS violations FROM violations WHERE violations > 0
