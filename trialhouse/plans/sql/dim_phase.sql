-- Distinct phase labels with their keys.
SELECT DISTINCT ('0x' || substr(md5(phases), 1, 15))::BIGINT AS phase_id, phases AS phase_name
FROM clean WHERE phases IS NOT NULL
