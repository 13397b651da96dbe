-- Conditions with the most distinct trials, top 10, ties by name.
, items AS (
    SELECT nct_number, trim(item, ' ') AS item
    FROM (
        SELECT nct_number, unnest(string_split(NULLIF(conditions, ''), '|')) AS item
        FROM clean
        WHERE nct_number IS NOT NULL
    )
),
pairs AS (
    SELECT DISTINCT
        ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id,
        CASE
            WHEN regexp_matches(item, '(?is)covid') THEN 'COVID-19'
            WHEN regexp_matches(item, '(?is)(sars.cov.*2)|corona.*virus') THEN 'SARS-CoV-2'
            ELSE item
        END AS condition_name
    FROM items
),
counts AS (
    SELECT condition_name, count(*) AS trial_count FROM pairs GROUP BY condition_name
)
SELECT
    CAST(row_number() OVER (ORDER BY trial_count DESC, condition_name) AS INTEGER) AS rank,
    condition_name,
    trial_count
FROM counts
ORDER BY trial_count DESC, condition_name
LIMIT 10
