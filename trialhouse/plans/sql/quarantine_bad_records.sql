-- Rows unfit for modelling, with their reasons in a fixed order.
, reasons AS (
    SELECT file_id, nct_number, list_filter([
        CASE WHEN nct_number IS NULL THEN 'missing_key' END,
        CASE WHEN nct_number IS NOT NULL AND NOT regexp_full_match(nct_number, 'NCT[0-9]{8}') THEN 'bad_key' END,
        CASE WHEN (start_date IS NOT NULL AND started_at IS NULL)
              OR (primary_completion_date IS NOT NULL AND primary_completed_at IS NULL)
              OR (completion_date IS NOT NULL AND completed_at IS NULL)
              OR (first_posted IS NOT NULL AND first_posted_at IS NULL)
              OR (last_update_posted IS NOT NULL AND last_update_posted_at IS NULL) THEN 'bad_date' END,
        CASE WHEN enrollment IS NOT NULL
              AND NOT regexp_full_match(enrollment, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN 'bad_enrollment' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM typed
)
SELECT file_id, nct_number, reasons FROM reasons WHERE len(reasons) > 0
