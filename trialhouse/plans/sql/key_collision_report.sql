-- Keys shared by distinct natural texts, per entity and key form.
, texts AS (
    SELECT DISTINCT 'trial' AS entity, nct_number AS text FROM clean WHERE nct_number IS NOT NULL
    UNION SELECT DISTINCT 'study_type', study_type FROM clean WHERE study_type IS NOT NULL
    UNION SELECT DISTINCT 'phase', phases FROM clean WHERE phases IS NOT NULL
    UNION SELECT DISTINCT 'condition', condition FROM condition_items
    UNION SELECT DISTINCT 'intervention', category FROM intervention_items
    UNION SELECT DISTINCT 'country', country FROM site_items WHERE country IS NOT NULL
),
keyed AS (
    SELECT entity, text, 'wide' AS key_mode, ('0x' || substr(md5(text), 1, 15))::BIGINT AS key_value FROM texts
    UNION ALL
    SELECT entity, text, 'int31',
        CASE WHEN ('0x' || substr(md5(text), 1, 8))::BIGINT < 2147483648 THEN ('0x' || substr(md5(text), 1, 8))::BIGINT
             ELSE 4294967296 - ('0x' || substr(md5(text), 1, 8))::BIGINT END
    FROM texts
)
SELECT key_mode, entity, key_value, count(*) AS texts FROM keyed GROUP BY ALL HAVING count(*) > 1
