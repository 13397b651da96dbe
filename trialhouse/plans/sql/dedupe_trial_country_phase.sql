-- Newest record per trial, country and phase.
, per_row AS (
    SELECT nct_number, phases, file_id, landed_at, last_update_posted_at,
        list_distinct(list_filter(list_transform(string_split(locations, '|'),
            lambda x: CASE WHEN trim(x, ' ') = '' THEN NULL ELSE trim(string_split(trim(x, ' '), ',')[-1], ' ') END),
            lambda y: y IS NOT NULL)) AS countries
    FROM typed WHERE nct_number IS NOT NULL
),
combos AS (
    SELECT nct_number, phases, file_id, landed_at, last_update_posted_at,
        unnest(CASE WHEN countries IS NULL OR len(countries) = 0 THEN [NULL::VARCHAR] ELSE countries END) AS country_name
    FROM per_row
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY nct_number, country_name, phases
        ORDER BY last_update_posted_at DESC NULLS LAST, landed_at DESC, file_id DESC) AS rn
    FROM combos
)
SELECT nct_number, country_name, phases AS phase_name, file_id, last_update_posted_at FROM ranked WHERE rn = 1
