-- Safe table names of delivered files.
, stems AS (
    SELECT file_id, file_name,
        regexp_replace(string_split(file_name, '/')[-1], '^(.+)\.[^.]*$', '\1', 's') AS stem
    FROM export_file_log
),
cleaned AS (
    SELECT file_id, file_name,
        regexp_replace(regexp_replace(lower(stem), '[\s-]+', '_', 'g'), '[^\p{L}\p{Nd}_]', '', 'g') AS s
    FROM stems
)
SELECT file_id, file_name, CASE WHEN regexp_matches(s, '^[a-z_]') THEN s ELSE 't_' || s END AS table_name
FROM cleaned
