-- Each trial id once, from the earliest delivery holding it.
, deliveries AS (
    SELECT file_id, row_number() OVER (ORDER BY max(landed_at), file_id) AS batch_no FROM trial_export GROUP BY file_id
),
f AS (
    SELECT DISTINCT d.batch_no, t.trial_id, t.nct_number, t.started_at, t.primary_completed_at, t.completed_at,
        t.first_posted_at, t.last_update_posted_at, t.enrollment_count AS enrollment, t.study_type_id, t.phase_id,
        t.acronym, t.title
    FROM typed t JOIN deliveries d USING (file_id) WHERE t.trial_id IS NOT NULL
),
firsts AS (SELECT trial_id, min(batch_no) AS b FROM f GROUP BY trial_id)
SELECT f.* EXCLUDE (batch_no) FROM f JOIN firsts ON f.trial_id = firsts.trial_id AND f.batch_no = firsts.b
