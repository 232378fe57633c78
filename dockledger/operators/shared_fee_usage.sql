-- Ledger use of fees offered by two or more departments.
WITH fc AS (SELECT DISTINCT department, fee_type FROM fee_catalog WHERE department IS NOT NULL AND fee_type IS NOT NULL),
sh AS (SELECT fee_type FROM fc GROUP BY 1 HAVING count(*) >= 2),
u AS (SELECT department, fee_type, count(*) AS n, sum(quantity) AS q FROM ledger_entries GROUP BY 1, 2)
SELECT fc.fee_type, fc.department, coalesce(u.n, 0) AS n_lines, coalesce(u.q, 0) AS total_quantity
FROM fc JOIN sh USING (fee_type) LEFT JOIN u ON u.department = fc.department AND u.fee_type = fc.fee_type
