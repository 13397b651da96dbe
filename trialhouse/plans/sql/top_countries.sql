-- Countries with the most distinct trials, top 10, ties by name.
, items AS (
    SELECT nct_number, trim(item, ' ') AS item
    FROM (
        SELECT nct_number, unnest(string_split(NULLIF(locations, ''), '|')) AS item
        FROM clean
        WHERE nct_number IS NOT NULL
    )
),
pairs AS (
    SELECT DISTINCT
        ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_id,
        trim(split_part(item, ',', -1), ' ') AS country_name
    FROM items
    WHERE item <> ''
),
counts AS (
    SELECT country_name, count(*) AS trial_count FROM pairs GROUP BY country_name
)
SELECT
    CAST(row_number() OVER (ORDER BY trial_count DESC, country_name) AS INTEGER) AS rank,
    country_name,
    trial_count
FROM counts
ORDER BY trial_count DESC, country_name
LIMIT 10
