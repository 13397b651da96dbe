-- Storage type of each text column after missing markers are gone.
SELECT 'nct_number' AS column_name, CASE
        WHEN count(nct_number) = 0 THEN 'string'
        WHEN bool_and(nct_number IS NULL OR (regexp_full_match(nct_number, '[+-]?[0-9]+') AND TRY_CAST(nct_number AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(nct_number IS NULL OR (regexp_full_match(nct_number, '[+-]?[0-9]+') AND TRY_CAST(nct_number AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(nct_number IS NULL OR regexp_full_match(nct_number, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(nct_number IS NULL OR nct_number IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'title' AS column_name, CASE
        WHEN count(title) = 0 THEN 'string'
        WHEN bool_and(title IS NULL OR (regexp_full_match(title, '[+-]?[0-9]+') AND TRY_CAST(title AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(title IS NULL OR (regexp_full_match(title, '[+-]?[0-9]+') AND TRY_CAST(title AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(title IS NULL OR regexp_full_match(title, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(title IS NULL OR title IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'acronym' AS column_name, CASE
        WHEN count(acronym) = 0 THEN 'string'
        WHEN bool_and(acronym IS NULL OR (regexp_full_match(acronym, '[+-]?[0-9]+') AND TRY_CAST(acronym AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(acronym IS NULL OR (regexp_full_match(acronym, '[+-]?[0-9]+') AND TRY_CAST(acronym AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(acronym IS NULL OR regexp_full_match(acronym, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(acronym IS NULL OR acronym IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'status' AS column_name, CASE
        WHEN count(status) = 0 THEN 'string'
        WHEN bool_and(status IS NULL OR (regexp_full_match(status, '[+-]?[0-9]+') AND TRY_CAST(status AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(status IS NULL OR (regexp_full_match(status, '[+-]?[0-9]+') AND TRY_CAST(status AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(status IS NULL OR regexp_full_match(status, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(status IS NULL OR status IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'study_results' AS column_name, CASE
        WHEN count(study_results) = 0 THEN 'string'
        WHEN bool_and(study_results IS NULL OR (regexp_full_match(study_results, '[+-]?[0-9]+') AND TRY_CAST(study_results AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(study_results IS NULL OR (regexp_full_match(study_results, '[+-]?[0-9]+') AND TRY_CAST(study_results AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(study_results IS NULL OR regexp_full_match(study_results, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(study_results IS NULL OR study_results IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'conditions' AS column_name, CASE
        WHEN count(conditions) = 0 THEN 'string'
        WHEN bool_and(conditions IS NULL OR (regexp_full_match(conditions, '[+-]?[0-9]+') AND TRY_CAST(conditions AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(conditions IS NULL OR (regexp_full_match(conditions, '[+-]?[0-9]+') AND TRY_CAST(conditions AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(conditions IS NULL OR regexp_full_match(conditions, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(conditions IS NULL OR conditions IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'interventions' AS column_name, CASE
        WHEN count(interventions) = 0 THEN 'string'
        WHEN bool_and(interventions IS NULL OR (regexp_full_match(interventions, '[+-]?[0-9]+') AND TRY_CAST(interventions AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(interventions IS NULL OR (regexp_full_match(interventions, '[+-]?[0-9]+') AND TRY_CAST(interventions AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(interventions IS NULL OR regexp_full_match(interventions, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(interventions IS NULL OR interventions IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'outcome_measures' AS column_name, CASE
        WHEN count(outcome_measures) = 0 THEN 'string'
        WHEN bool_and(outcome_measures IS NULL OR (regexp_full_match(outcome_measures, '[+-]?[0-9]+') AND TRY_CAST(outcome_measures AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(outcome_measures IS NULL OR (regexp_full_match(outcome_measures, '[+-]?[0-9]+') AND TRY_CAST(outcome_measures AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(outcome_measures IS NULL OR regexp_full_match(outcome_measures, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(outcome_measures IS NULL OR outcome_measures IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'sponsor_collaborators' AS column_name, CASE
        WHEN count(sponsor_collaborators) = 0 THEN 'string'
        WHEN bool_and(sponsor_collaborators IS NULL OR (regexp_full_match(sponsor_collaborators, '[+-]?[0-9]+') AND TRY_CAST(sponsor_collaborators AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(sponsor_collaborators IS NULL OR (regexp_full_match(sponsor_collaborators, '[+-]?[0-9]+') AND TRY_CAST(sponsor_collaborators AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(sponsor_collaborators IS NULL OR regexp_full_match(sponsor_collaborators, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(sponsor_collaborators IS NULL OR sponsor_collaborators IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'gender' AS column_name, CASE
        WHEN count(gender) = 0 THEN 'string'
        WHEN bool_and(gender IS NULL OR (regexp_full_match(gender, '[+-]?[0-9]+') AND TRY_CAST(gender AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(gender IS NULL OR (regexp_full_match(gender, '[+-]?[0-9]+') AND TRY_CAST(gender AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(gender IS NULL OR regexp_full_match(gender, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(gender IS NULL OR gender IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'age' AS column_name, CASE
        WHEN count(age) = 0 THEN 'string'
        WHEN bool_and(age IS NULL OR (regexp_full_match(age, '[+-]?[0-9]+') AND TRY_CAST(age AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(age IS NULL OR (regexp_full_match(age, '[+-]?[0-9]+') AND TRY_CAST(age AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(age IS NULL OR regexp_full_match(age, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(age IS NULL OR age IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'phases' AS column_name, CASE
        WHEN count(phases) = 0 THEN 'string'
        WHEN bool_and(phases IS NULL OR (regexp_full_match(phases, '[+-]?[0-9]+') AND TRY_CAST(phases AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(phases IS NULL OR (regexp_full_match(phases, '[+-]?[0-9]+') AND TRY_CAST(phases AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(phases IS NULL OR regexp_full_match(phases, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(phases IS NULL OR phases IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'enrollment' AS column_name, CASE
        WHEN count(enrollment) = 0 THEN 'string'
        WHEN bool_and(enrollment IS NULL OR (regexp_full_match(enrollment, '[+-]?[0-9]+') AND TRY_CAST(enrollment AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(enrollment IS NULL OR (regexp_full_match(enrollment, '[+-]?[0-9]+') AND TRY_CAST(enrollment AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(enrollment IS NULL OR regexp_full_match(enrollment, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(enrollment IS NULL OR enrollment IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'funded_bys' AS column_name, CASE
        WHEN count(funded_bys) = 0 THEN 'string'
        WHEN bool_and(funded_bys IS NULL OR (regexp_full_match(funded_bys, '[+-]?[0-9]+') AND TRY_CAST(funded_bys AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(funded_bys IS NULL OR (regexp_full_match(funded_bys, '[+-]?[0-9]+') AND TRY_CAST(funded_bys AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(funded_bys IS NULL OR regexp_full_match(funded_bys, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(funded_bys IS NULL OR funded_bys IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'study_type' AS column_name, CASE
        WHEN count(study_type) = 0 THEN 'string'
        WHEN bool_and(study_type IS NULL OR (regexp_full_match(study_type, '[+-]?[0-9]+') AND TRY_CAST(study_type AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(study_type IS NULL OR (regexp_full_match(study_type, '[+-]?[0-9]+') AND TRY_CAST(study_type AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(study_type IS NULL OR regexp_full_match(study_type, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(study_type IS NULL OR study_type IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'study_designs' AS column_name, CASE
        WHEN count(study_designs) = 0 THEN 'string'
        WHEN bool_and(study_designs IS NULL OR (regexp_full_match(study_designs, '[+-]?[0-9]+') AND TRY_CAST(study_designs AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(study_designs IS NULL OR (regexp_full_match(study_designs, '[+-]?[0-9]+') AND TRY_CAST(study_designs AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(study_designs IS NULL OR regexp_full_match(study_designs, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(study_designs IS NULL OR study_designs IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'other_ids' AS column_name, CASE
        WHEN count(other_ids) = 0 THEN 'string'
        WHEN bool_and(other_ids IS NULL OR (regexp_full_match(other_ids, '[+-]?[0-9]+') AND TRY_CAST(other_ids AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(other_ids IS NULL OR (regexp_full_match(other_ids, '[+-]?[0-9]+') AND TRY_CAST(other_ids AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(other_ids IS NULL OR regexp_full_match(other_ids, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(other_ids IS NULL OR other_ids IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'start_date' AS column_name, CASE
        WHEN count(start_date) = 0 THEN 'string'
        WHEN bool_and(start_date IS NULL OR (regexp_full_match(start_date, '[+-]?[0-9]+') AND TRY_CAST(start_date AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(start_date IS NULL OR (regexp_full_match(start_date, '[+-]?[0-9]+') AND TRY_CAST(start_date AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(start_date IS NULL OR regexp_full_match(start_date, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(start_date IS NULL OR start_date IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'primary_completion_date' AS column_name, CASE
        WHEN count(primary_completion_date) = 0 THEN 'string'
        WHEN bool_and(primary_completion_date IS NULL OR (regexp_full_match(primary_completion_date, '[+-]?[0-9]+') AND TRY_CAST(primary_completion_date AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(primary_completion_date IS NULL OR (regexp_full_match(primary_completion_date, '[+-]?[0-9]+') AND TRY_CAST(primary_completion_date AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(primary_completion_date IS NULL OR regexp_full_match(primary_completion_date, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(primary_completion_date IS NULL OR primary_completion_date IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'completion_date' AS column_name, CASE
        WHEN count(completion_date) = 0 THEN 'string'
        WHEN bool_and(completion_date IS NULL OR (regexp_full_match(completion_date, '[+-]?[0-9]+') AND TRY_CAST(completion_date AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(completion_date IS NULL OR (regexp_full_match(completion_date, '[+-]?[0-9]+') AND TRY_CAST(completion_date AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(completion_date IS NULL OR regexp_full_match(completion_date, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(completion_date IS NULL OR completion_date IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'first_posted' AS column_name, CASE
        WHEN count(first_posted) = 0 THEN 'string'
        WHEN bool_and(first_posted IS NULL OR (regexp_full_match(first_posted, '[+-]?[0-9]+') AND TRY_CAST(first_posted AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(first_posted IS NULL OR (regexp_full_match(first_posted, '[+-]?[0-9]+') AND TRY_CAST(first_posted AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(first_posted IS NULL OR regexp_full_match(first_posted, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(first_posted IS NULL OR first_posted IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'results_first_posted' AS column_name, CASE
        WHEN count(results_first_posted) = 0 THEN 'string'
        WHEN bool_and(results_first_posted IS NULL OR (regexp_full_match(results_first_posted, '[+-]?[0-9]+') AND TRY_CAST(results_first_posted AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(results_first_posted IS NULL OR (regexp_full_match(results_first_posted, '[+-]?[0-9]+') AND TRY_CAST(results_first_posted AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(results_first_posted IS NULL OR regexp_full_match(results_first_posted, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(results_first_posted IS NULL OR results_first_posted IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'last_update_posted' AS column_name, CASE
        WHEN count(last_update_posted) = 0 THEN 'string'
        WHEN bool_and(last_update_posted IS NULL OR (regexp_full_match(last_update_posted, '[+-]?[0-9]+') AND TRY_CAST(last_update_posted AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(last_update_posted IS NULL OR (regexp_full_match(last_update_posted, '[+-]?[0-9]+') AND TRY_CAST(last_update_posted AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(last_update_posted IS NULL OR regexp_full_match(last_update_posted, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(last_update_posted IS NULL OR last_update_posted IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'locations' AS column_name, CASE
        WHEN count(locations) = 0 THEN 'string'
        WHEN bool_and(locations IS NULL OR (regexp_full_match(locations, '[+-]?[0-9]+') AND TRY_CAST(locations AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(locations IS NULL OR (regexp_full_match(locations, '[+-]?[0-9]+') AND TRY_CAST(locations AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(locations IS NULL OR regexp_full_match(locations, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(locations IS NULL OR locations IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
UNION ALL
SELECT 'url' AS column_name, CASE
        WHEN count(url) = 0 THEN 'string'
        WHEN bool_and(url IS NULL OR (regexp_full_match(url, '[+-]?[0-9]+') AND TRY_CAST(url AS INTEGER) IS NOT NULL)) THEN 'integer'
        WHEN bool_and(url IS NULL OR (regexp_full_match(url, '[+-]?[0-9]+') AND TRY_CAST(url AS BIGINT) IS NOT NULL)) THEN 'bigint'
        WHEN bool_and(url IS NULL OR regexp_full_match(url, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
        WHEN bool_and(url IS NULL OR url IN ('true', 'True', 'TRUE', 'false', 'False', 'FALSE')) THEN 'boolean'
        ELSE 'string' END AS storage_type FROM clean
