-- New, changed and unchanged trials and repeated rows per delivery.
, deliveries AS (
    SELECT file_id, CAST(row_number() OVER (ORDER BY max(landed_at), file_id) AS INTEGER) AS batch_no
    FROM trial_export GROUP BY file_id
),
contents AS (
    SELECT DISTINCT d.batch_no, c.* EXCLUDE (file_id, landed_at)
    FROM clean c JOIN deliveries d USING (file_id) WHERE c.nct_number IS NOT NULL
),
firsts AS (
    SELECT batch_no, nct_number,
        min(batch_no) OVER (PARTITION BY nct_number) AS first_trial,
        min(batch_no) OVER (PARTITION BY nct_number, title, acronym, status, study_results, conditions, interventions,
            outcome_measures, sponsor_collaborators, gender, age, phases, enrollment, funded_bys, study_type,
            study_designs, other_ids, start_date, primary_completion_date, completion_date, first_posted,
            results_first_posted, last_update_posted, locations, url) AS first_content
    FROM contents
),
per_trial AS (
    SELECT batch_no, nct_number, bool_or(first_trial = batch_no) AS is_new, bool_and(first_content < batch_no) AS all_old
    FROM firsts GROUP BY batch_no, nct_number
),
trials AS (
    SELECT batch_no, count(*) FILTER (WHERE is_new) AS new_trials,
        count(*) FILTER (WHERE NOT is_new AND NOT all_old) AS changed_trials,
        count(*) FILTER (WHERE NOT is_new AND all_old) AS unchanged_trials
    FROM per_trial GROUP BY batch_no
),
row_groups AS (SELECT c.*, count(*) AS n FROM clean c GROUP BY ALL),
repeats AS (
    SELECT d.batch_no, sum(n - 1) AS repeated_rows FROM row_groups g JOIN deliveries d USING (file_id) GROUP BY d.batch_no
)
SELECT d.file_id, d.batch_no, coalesce(new_trials, 0) AS new_trials, coalesce(changed_trials, 0) AS changed_trials,
    coalesce(unchanged_trials, 0) AS unchanged_trials, coalesce(repeated_rows, 0)::BIGINT AS repeated_rows
FROM deliveries d LEFT JOIN trials USING (batch_no) LEFT JOIN repeats USING (batch_no)
