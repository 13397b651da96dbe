-- Declared against landed record counts per delivered file.
, loaded AS (SELECT file_id, count(*) AS n FROM trial_export GROUP BY file_id)
SELECT f.file_id, f.file_name, f.declared_records, coalesce(l.n, 0) AS loaded_records,
    CASE WHEN f.declared_records IS NULL THEN NULL ELSE f.declared_records = coalesce(l.n, 0) END AS matches
FROM export_file_log f LEFT JOIN loaded l ON f.file_id = l.file_id
