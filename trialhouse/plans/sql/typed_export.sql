-- Typed export rows: keys, the five registry dates and rounded enrollment (DuckDB).
typed AS (
    SELECT
        clean.*,
        ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id,
        CASE
            WHEN regexp_matches(start_date, '\d{1,2},\s*\d{4}') THEN make_date(
                CAST(regexp_extract(start_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 3) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(start_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 1))),
                CAST(regexp_extract(start_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 2) AS INTEGER))
            WHEN regexp_matches(start_date, '^[A-Za-z]+ \d{4}$') THEN make_date(
                CAST(split_part(start_date, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(start_date, ' ', 1))), 1)
            WHEN regexp_matches(start_date, '^[A-Za-z]+ \d{4} \d{1,2}$') THEN make_date(
                CAST(split_part(start_date, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(start_date, ' ', 1))),
                CAST(split_part(start_date, ' ', 3) AS INTEGER))
        END AS started_at,
        CASE
            WHEN regexp_matches(primary_completion_date, '\d{1,2},\s*\d{4}') THEN make_date(
                CAST(regexp_extract(primary_completion_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 3) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(primary_completion_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 1))),
                CAST(regexp_extract(primary_completion_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 2) AS INTEGER))
            WHEN regexp_matches(primary_completion_date, '^[A-Za-z]+ \d{4}$') THEN make_date(
                CAST(split_part(primary_completion_date, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(primary_completion_date, ' ', 1))), 1)
            WHEN regexp_matches(primary_completion_date, '^[A-Za-z]+ \d{4} \d{1,2}$') THEN make_date(
                CAST(split_part(primary_completion_date, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(primary_completion_date, ' ', 1))),
                CAST(split_part(primary_completion_date, ' ', 3) AS INTEGER))
        END AS primary_completed_at,
        CASE
            WHEN regexp_matches(completion_date, '\d{1,2},\s*\d{4}') THEN make_date(
                CAST(regexp_extract(completion_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 3) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(completion_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 1))),
                CAST(regexp_extract(completion_date, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 2) AS INTEGER))
            WHEN regexp_matches(completion_date, '^[A-Za-z]+ \d{4}$') THEN make_date(
                CAST(split_part(completion_date, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(completion_date, ' ', 1))), 1)
            WHEN regexp_matches(completion_date, '^[A-Za-z]+ \d{4} \d{1,2}$') THEN make_date(
                CAST(split_part(completion_date, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(completion_date, ' ', 1))),
                CAST(split_part(completion_date, ' ', 3) AS INTEGER))
        END AS completed_at,
        CASE
            WHEN regexp_matches(first_posted, '\d{1,2},\s*\d{4}') THEN make_date(
                CAST(regexp_extract(first_posted, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 3) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(first_posted, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 1))),
                CAST(regexp_extract(first_posted, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 2) AS INTEGER))
            WHEN regexp_matches(first_posted, '^[A-Za-z]+ \d{4}$') THEN make_date(
                CAST(split_part(first_posted, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(first_posted, ' ', 1))), 1)
            WHEN regexp_matches(first_posted, '^[A-Za-z]+ \d{4} \d{1,2}$') THEN make_date(
                CAST(split_part(first_posted, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(first_posted, ' ', 1))),
                CAST(split_part(first_posted, ' ', 3) AS INTEGER))
        END AS first_posted_at,
        CASE
            WHEN regexp_matches(last_update_posted, '\d{1,2},\s*\d{4}') THEN make_date(
                CAST(regexp_extract(last_update_posted, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 3) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(regexp_extract(last_update_posted, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 1))),
                CAST(regexp_extract(last_update_posted, '^\s*([A-Za-z]+)\s+(\d{1,2}),\s*(\d{4})\s*$', 2) AS INTEGER))
            WHEN regexp_matches(last_update_posted, '^[A-Za-z]+ \d{4}$') THEN make_date(
                CAST(split_part(last_update_posted, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(last_update_posted, ' ', 1))), 1)
            WHEN regexp_matches(last_update_posted, '^[A-Za-z]+ \d{4} \d{1,2}$') THEN make_date(
                CAST(split_part(last_update_posted, ' ', 2) AS INTEGER),
                list_position(['january', 'february', 'march', 'april', 'may', 'june', 'july', 'august', 'september', 'october', 'november', 'december'], lower(split_part(last_update_posted, ' ', 1))),
                CAST(split_part(last_update_posted, ' ', 3) AS INTEGER))
        END AS last_update_posted_at,
        CAST(round(CAST(enrollment AS DECIMAL(38, 18)), 0) AS INTEGER) AS enrollment_count,
        ('0x' || substr(md5(study_type), 1, 15))::BIGINT AS study_type_id,
        ('0x' || substr(md5(phases), 1, 15))::BIGINT AS phase_id
    FROM clean
),
-- The newest version of each registry number.
latest AS (
    SELECT * FROM (
        SELECT typed.*, row_number() OVER (
            PARTITION BY nct_number
            ORDER BY last_update_posted_at DESC NULLS LAST, landed_at DESC, file_id DESC) AS version_rank
        FROM typed
        WHERE nct_number IS NOT NULL
    ) WHERE version_rank = 1
),
-- Items of the three list columns, spaces stripped, empty items kept.
list_items AS (
    SELECT file_id, nct_number, list_column, trim(item, ' ') AS item
    FROM (
        SELECT file_id, nct_number, 'conditions' AS list_column, unnest(string_split(conditions, '|')) AS item FROM clean
        UNION ALL
        SELECT file_id, nct_number, 'interventions', unnest(string_split(interventions, '|')) FROM clean
        UNION ALL
        SELECT file_id, nct_number, 'locations', unnest(string_split(locations, '|')) FROM clean
    )
),
-- Condition items with their canonical condition.
condition_items AS (
    SELECT file_id, nct_number, item AS source_condition,
        CASE
            WHEN regexp_matches(item, '(?is)covid') THEN 'COVID-19'
            WHEN regexp_matches(item, '(?is)(sars.cov.*2)|corona.*virus') THEN 'SARS-CoV-2'
            ELSE item
        END AS condition
    FROM list_items WHERE list_column = 'conditions'
),
-- Intervention items with their category.
intervention_items AS (
    SELECT file_id, nct_number, item, split_part(item, ':', 1) AS category
    FROM list_items WHERE list_column = 'interventions'
),
-- Site items with their country (NULL for the empty item).
site_items AS (
    SELECT file_id, nct_number, item,
        CASE WHEN item = '' THEN NULL ELSE trim(string_split(item, ',')[-1], ' ') END AS country
    FROM list_items WHERE list_column = 'locations'
),
-- The staged model: five dimensions, the trial fact and three link tables.
s_study_type AS (
    SELECT DISTINCT ('0x' || substr(md5(study_type), 1, 15))::BIGINT AS study_type_id, study_type AS study_type_name FROM clean WHERE study_type IS NOT NULL
),
s_phase AS (
    SELECT DISTINCT ('0x' || substr(md5(phases), 1, 15))::BIGINT AS phase_id, phases AS phase_name FROM clean WHERE phases IS NOT NULL
),
s_condition AS (
    SELECT DISTINCT ('0x' || substr(md5(condition), 1, 15))::BIGINT AS condition_id, condition AS condition_name FROM condition_items
),
s_intervention AS (
    SELECT DISTINCT ('0x' || substr(md5(category), 1, 15))::BIGINT AS intervention_id, category AS intervention_name FROM intervention_items
),
s_country AS (
    SELECT DISTINCT ('0x' || substr(md5(coalesce(country, '')), 1, 15))::BIGINT AS country_id, country AS country_name FROM site_items
),
s_trial AS (
    SELECT trial_id, nct_number, study_type_id, phase_id FROM typed
),
s_trial_condition AS (
    SELECT ('0x' || substr(md5(trial_id::VARCHAR || ':' || condition_id::VARCHAR), 1, 15))::BIGINT AS trial_condition_id, trial_id, condition_id
    FROM (SELECT DISTINCT ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id, ('0x' || substr(md5(condition), 1, 15))::BIGINT AS condition_id
          FROM condition_items WHERE nct_number IS NOT NULL)
),
s_trial_intervention AS (
    SELECT ('0x' || substr(md5(trial_id::VARCHAR || ':' || intervention_id::VARCHAR), 1, 15))::BIGINT AS trial_intervention_id, trial_id, intervention_id
    FROM (SELECT DISTINCT ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id, ('0x' || substr(md5(category), 1, 15))::BIGINT AS intervention_id
          FROM intervention_items WHERE nct_number IS NOT NULL)
),
s_trial_country AS (
    SELECT ('0x' || substr(md5(trial_id::VARCHAR || ':' || country_id::VARCHAR), 1, 15))::BIGINT AS trial_country_id, trial_id, country_id
    FROM (SELECT DISTINCT ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id, ('0x' || substr(md5(country), 1, 15))::BIGINT AS country_id
          FROM site_items WHERE nct_number IS NOT NULL AND country IS NOT NULL)
)
