-- Phase labels ordered by their first number as text, labels without one last.
, phases AS (
    SELECT DISTINCT phases AS phase_name, regexp_extract(phases, '[0-9]+') AS n FROM clean WHERE phases IS NOT NULL
)
SELECT phase_name, nullif(n, '') AS phase_number,
    CAST(row_number() OVER (ORDER BY nullif(n, '') ASC NULLS LAST, phase_name) AS INTEGER) AS sort_rank
FROM phases
