-- Distinct trials per country and canonical condition.
, tc AS (
    SELECT DISTINCT nct_number, country FROM site_items WHERE nct_number IS NOT NULL AND country IS NOT NULL
),
td AS (
    SELECT DISTINCT nct_number, condition FROM condition_items WHERE nct_number IS NOT NULL
)
SELECT tc.country AS country_name, td.condition AS condition_name, count(DISTINCT tc.nct_number) AS trials
FROM tc JOIN td ON tc.nct_number = td.nct_number
GROUP BY 1, 2
