,
newest AS (
    SELECT DISTINCT ON (nct_number) * FROM typed WHERE nct_number IS NOT NULL
    ORDER BY nct_number, last_update_posted_at DESC NULLS LAST, landed_at DESC, file_id DESC,
        nct_number DESC NULLS LAST, title DESC NULLS LAST, acronym DESC NULLS LAST, status DESC NULLS LAST, study_results DESC NULLS LAST, conditions DESC NULLS LAST, interventions DESC NULLS LAST, outcome_measures DESC NULLS LAST, sponsor_collaborators DESC NULLS LAST, gender DESC NULLS LAST, age DESC NULLS LAST, phases DESC NULLS LAST, enrollment DESC NULLS LAST, funded_bys DESC NULLS LAST, study_type DESC NULLS LAST, study_designs DESC NULLS LAST, other_ids DESC NULLS LAST, start_date DESC NULLS LAST, primary_completion_date DESC NULLS LAST, completion_date DESC NULLS LAST, first_posted DESC NULLS LAST, results_first_posted DESC NULLS LAST, last_update_posted DESC NULLS LAST, locations DESC NULLS LAST, url DESC NULLS LAST
)
-- Current trials with the names of their conditions, intervention categories and countries.
SELECT trial_id, nct_number, started_at, primary_completed_at, completed_at, first_posted_at, last_update_posted_at,
    enrollment_count AS enrollment, study_type AS study_type_name, phases AS phase_name, acronym, title,
    coalesce(list_sort(list_distinct([
        CASE WHEN regexp_matches(x, '(?is)covid') THEN 'COVID-19'
             WHEN regexp_matches(x, '(?is)(sars.cov.*2)|corona.*virus') THEN 'SARS-CoV-2' ELSE x END
        FOR x IN [trim(y, ' ') FOR y IN string_split(conditions, '|')]])), []) AS conditions,
    coalesce(list_sort(list_distinct([split_part(trim(x, ' '), ':', 1) FOR x IN string_split(interventions, '|')])), []) AS interventions,
    coalesce(list_sort(list_distinct([trim(string_split(x, ',')[-1], ' ') FOR x IN string_split(locations, '|') IF trim(x, ' ') <> ''])), []) AS countries
FROM newest
