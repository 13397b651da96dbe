-- Lead sponsors (first listed name) with the most current trials, top 10.
, sponsors AS (
    SELECT trim(string_split(sponsor_collaborators, '|')[1], ' ') AS sponsor_name FROM latest
),
counts AS (
    SELECT sponsor_name, count(*) AS trial_count FROM sponsors
    WHERE sponsor_name IS NOT NULL AND sponsor_name <> '' GROUP BY sponsor_name
)
SELECT CAST(row_number() OVER (ORDER BY trial_count DESC, sponsor_name) AS INTEGER) AS rank, sponsor_name, trial_count
FROM counts ORDER BY trial_count DESC, sponsor_name LIMIT 10
