-- Ledger use of every catalog pair.
WITH fc AS (SELECT DISTINCT department, fee_type FROM fee_catalog WHERE department IS NOT NULL AND fee_type IS NOT NULL),
u AS (SELECT department, fee_type, count(*) AS n, max(submitted_at) AS last_used FROM ledger_entries GROUP BY 1, 2)
SELECT fc.department, fc.fee_type, coalesce(u.n, 0) AS n_lines, u.last_used
FROM fc LEFT JOIN u ON u.department = fc.department AND u.fee_type = fc.fee_type
