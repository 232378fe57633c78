-- Fees listed in their own department.
WITH l AS (SELECT DISTINCT submission_id, add_seq, department, fee_type FROM fee_lines),
fc AS (SELECT DISTINCT department, fee_type FROM fee_catalog)
SELECT l.submission_id, l.add_seq, l.department, l.fee_type, fc.fee_type IS NOT NULL AS fee_ok
FROM l LEFT JOIN fc ON l.department = fc.department AND l.fee_type = fc.fee_type
