-- Ledger and file-name stamps of each submission's time, truncated to seconds.
SELECT DISTINCT submission_id, strftime(date_trunc('second', submitted_at), '%Y-%m-%d %H:%M:%S') AS ledger_stamp,
       strftime(date_trunc('second', submitted_at), '%Y%m%d_%H%M%S') AS file_stamp FROM submissions
