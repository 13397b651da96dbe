,
vals AS (
    UNPIVOT (SELECT row_number() OVER () AS row_no, nct_number AS trial, * EXCLUDE (file_id, landed_at) FROM clean)
    ON COLUMNS(* EXCLUDE (row_no, trial)) INTO NAME column_name VALUE value
),
varying AS (
    SELECT column_name, count(*) AS trials FROM (
        SELECT column_name, trial FROM vals WHERE trial IS NOT NULL GROUP BY ALL HAVING count(DISTINCT value) > 1
    ) GROUP BY column_name
)
-- Gaps, spellings, list lengths and trials with changing values of every text column.
SELECT column_name, (SELECT count(*) FROM clean) - count(*) AS null_rows, count(DISTINCT value) AS distinct_values,
    count(DISTINCT lower(trim(value, ' '))) AS folded_values, max(len(string_split(value, '|')))::INTEGER AS max_items,
    coalesce(any_value(varying.trials), 0) AS varying_trials
FROM vals LEFT JOIN varying USING (column_name)
GROUP BY column_name
