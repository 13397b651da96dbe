-- Wide and 31-bit keys of each distinct registry number.
, numbers AS (
    SELECT DISTINCT nct_number FROM clean WHERE nct_number IS NOT NULL
),
keyed AS (
    SELECT nct_number,
        ('0x' || substr(md5(nct_number), 1, 15))::BIGINT AS trial_key,
        ('0x' || substr(md5(nct_number), 1, 8))::BIGINT AS u
    FROM numbers
)
SELECT nct_number, trial_key, CASE WHEN u < 2147483648 THEN u ELSE 4294967296 - u END AS trial_key_int31
FROM keyed
