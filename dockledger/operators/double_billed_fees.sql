-- Fees on two or more work orders of one customer and stripped reference number, in the stored ledger and the new batch.
WITH u AS (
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
        FROM js WHERE status = 'ACCEPTED'),
rows AS (SELECT acc.ts_sec AS submitted_at, CASE WHEN acc.wo_number IS NOT NULL THEN printf('WO-%06d', acc.wo_number) END AS work_order_id, acc.reference_number,
           jl.department, acc.customer, acc.carrier_type, jl.fee_type, jl.quantity, coalesce(acc.notes, '') AS notes,
           CASE WHEN acc.file_name IS NULL OR acc.file_name = '' THEN '' ELSE 'uploads/' || strftime(date_trunc('second', acc.submitted_at), '%Y%m%d_%H%M%S') || '_' || acc.file_name END AS file_link, acc.wo_number,
           CAST(row_number() OVER (PARTITION BY acc.submission_id ORDER BY jl.dept_rank, jl.add_seq) AS INTEGER) AS line_no,
           acc.submission_id
         FROM acc JOIN jl ON jl.submission_id = acc.submission_id AND jl.fee_ok AND jl.qty_ok)
SELECT submitted_at, work_order_id, reference_number, department, customer, carrier_type, fee_type, quantity, notes, file_link, wo_number, line_no, submission_id, batch_id FROM ledger_entries
UNION ALL
SELECT submitted_at, work_order_id, reference_number, department, customer, carrier_type, fee_type, quantity, notes, file_link, wo_number, line_no, submission_id, (SELECT coalesce(max(batch_id), 0) + 1 FROM ledger_entries) AS batch_id FROM rows
),
new_rows AS (SELECT * FROM u WHERE batch_id > (SELECT coalesce(max(batch_id), 0) FROM ledger_entries)),
r AS (SELECT * REPLACE (regexp_replace(reference_number, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS reference_number) FROM u),
o AS (SELECT customer, reference_number, department, fee_type, work_order_id, sum(quantity) AS q,
        row_number() OVER (PARTITION BY customer, reference_number, department, fee_type ORDER BY min(submitted_at), work_order_id) AS age
      FROM r WHERE reference_number <> '' GROUP BY customer, reference_number, department, fee_type, work_order_id)
SELECT customer, reference_number, department, fee_type, count(*) AS n_orders, list_sort(list(work_order_id)) AS work_order_ids,
       CAST(sum(q) AS BIGINT) AS total_quantity, CAST(sum(q) FILTER (WHERE age > 1) AS BIGINT) AS repeat_quantity
FROM o GROUP BY ALL HAVING count(*) > 1
