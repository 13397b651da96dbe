-- Study types and phases in use, ranked within their kind.
, options AS (
    SELECT DISTINCT 'study_type' AS option_kind, study_type AS option_value FROM latest WHERE study_type IS NOT NULL
    UNION ALL
    SELECT DISTINCT 'phase', phases FROM latest WHERE phases IS NOT NULL
)
SELECT option_kind, option_value,
    CAST(row_number() OVER (PARTITION BY option_kind ORDER BY option_value) AS INTEGER) AS position
FROM options
