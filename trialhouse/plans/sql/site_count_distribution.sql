,
sites AS (
    SELECT nct_number, last_update_posted_at, landed_at, file_id,
        [trim(x, ' ') FOR x IN string_split(coalesce(locations, ''), '|') IF trim(x, ' ') <> ''] AS listed
    FROM typed WHERE nct_number IS NOT NULL
),
counted AS (
    SELECT *, len(listed)::INTEGER AS site_count,
        len(list_distinct([trim(string_split(x, ',')[-1], ' ') FOR x IN listed]))::INTEGER AS country_count
    FROM sites
),
newest AS (
    SELECT DISTINCT ON (nct_number) * FROM counted
    ORDER BY nct_number, last_update_posted_at DESC NULLS LAST, landed_at DESC, file_id DESC, site_count DESC, country_count DESC
)
-- How many current trials list so many sites in so many countries.
SELECT site_count, country_count, count(*) AS trials FROM newest GROUP BY ALL
