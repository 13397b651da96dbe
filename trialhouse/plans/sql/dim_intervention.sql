-- Distinct intervention categories with their keys.
SELECT DISTINCT ('0x' || substr(md5(category), 1, 15))::BIGINT AS intervention_id, category AS intervention_name
FROM intervention_items
