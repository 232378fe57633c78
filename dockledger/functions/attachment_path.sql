-- Each submission's file link.
SELECT DISTINCT submission_id, CASE WHEN file_name IS NULL OR file_name = '' THEN '' ELSE 'uploads/' || strftime(date_trunc('second', submitted_at), '%Y%m%d_%H%M%S') || '_' || file_name END AS file_link FROM submissions
