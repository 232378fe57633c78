-- Consecutive ids for accepted submissions after the stored ledger.
WITH 
s AS (SELECT DISTINCT * FROM submissions),
l AS (SELECT DISTINCT * FROM fee_lines),
fc AS (SELECT department, fee_type, min(dept_rank) AS dept_rank FROM fee_catalog
       WHERE department IS NOT NULL AND fee_type IS NOT NULL GROUP BY department, fee_type),
cc AS (SELECT DISTINCT customer FROM customer_catalog WHERE customer IS NOT NULL),
jl AS (SELECT l.*, fc.dept_rank, fc.fee_type IS NOT NULL AS fee_ok, coalesce(l.quantity >= 1, false) AS qty_ok
       FROM l LEFT JOIN fc ON l.department = fc.department AND l.fee_type = fc.fee_type),
nv AS (SELECT submission_id, count(*) AS n_lines, count(*) FILTER (WHERE fee_ok AND qty_ok) AS n_valid
       FROM jl GROUP BY submission_id),
js AS (SELECT s.*, coalesce(nv.n_lines, 0) AS n_lines, coalesce(nv.n_valid, 0) AS n_valid,
         CASE WHEN (s.reference_number IS NULL OR NOT regexp_matches(s.reference_number, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) THEN 'REFERENCE_REQUIRED'
              WHEN coalesce(nv.n_valid, 0) = 0 THEN 'NO_FEES'
              WHEN s.customer IS NULL OR s.customer NOT IN (SELECT customer FROM cc) THEN 'UNKNOWN_CUSTOMER'
              WHEN s.carrier_type IS NULL OR s.carrier_type NOT IN ('SPD', 'LTL') THEN 'INVALID_CARRIER'
              ELSE 'ACCEPTED' END AS status
       FROM s LEFT JOIN nv USING (submission_id)),
acc AS (SELECT js.*, date_trunc('second', js.submitted_at) AS ts_sec,
          (SELECT coalesce(max(wo_number), 0) FROM ledger_entries) + row_number() OVER (ORDER BY date_trunc('second', js.submitted_at), js.submission_id) AS wo_number
        FROM js WHERE status = 'ACCEPTED')
SELECT submission_id, ts_sec AS submitted_at, wo_number, CASE WHEN wo_number IS NOT NULL THEN printf('WO-%06d', wo_number) END AS work_order_id FROM acc
