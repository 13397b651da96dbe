-- Distinct canonical conditions with their keys.
SELECT DISTINCT ('0x' || substr(md5(condition), 1, 15))::BIGINT AS condition_id, condition AS condition_name
FROM condition_items
