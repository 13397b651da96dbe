-- Distinct countries, NULL included and keyed as the empty text.
SELECT DISTINCT ('0x' || substr(md5(coalesce(country, '')), 1, 15))::BIGINT AS country_id, country AS country_name
FROM site_items
