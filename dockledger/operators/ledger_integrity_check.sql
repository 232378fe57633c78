-- Violations of each ledger invariant.
WITH cc AS (SELECT DISTINCT customer FROM customer_catalog WHERE customer IS NOT NULL),
fc AS (SELECT DISTINCT department, fee_type FROM fee_catalog),
lines AS (SELECT wo_number, line_no, count(*) AS n FROM ledger_entries
          WHERE wo_number IS NOT NULL AND line_no IS NOT NULL GROUP BY 1, 2),
orders AS (SELECT wo_number, sum(n) AS k, count(*) AS d, min(line_no) AS lo, max(line_no) AS hi FROM lines GROUP BY 1),
hdr AS (SELECT wo_number, count(DISTINCT (submitted_at, reference_number, customer, carrier_type, notes, file_link)) AS h
        FROM ledger_entries WHERE wo_number IS NOT NULL GROUP BY 1)
SELECT 'MISSING_NUMBER' AS rule, (SELECT count(*) FROM ledger_entries WHERE wo_number IS NULL) AS n_violations
UNION ALL SELECT 'ID_TEXT_MISMATCH', (SELECT count(*) FROM ledger_entries WHERE wo_number IS NOT NULL
          AND (work_order_id IS NULL OR work_order_id <> printf('WO-%06d', wo_number)))
UNION ALL SELECT 'DUPLICATE_LINE', (SELECT coalesce(sum(n - 1), 0) FROM lines)
UNION ALL SELECT 'LINE_GAP', (SELECT count(*) FROM orders WHERE NOT (d = k AND lo = 1 AND hi = k))
UNION ALL SELECT 'HEADER_MISMATCH', (SELECT count(*) FROM hdr WHERE h > 1)
UNION ALL SELECT 'BAD_QUANTITY', (SELECT count(*) FROM ledger_entries WHERE quantity < 1)
UNION ALL SELECT 'UNKNOWN_FEE', (SELECT count(*) FROM ledger_entries e WHERE NOT EXISTS
          (SELECT 1 FROM fc WHERE fc.department = e.department AND fc.fee_type = e.fee_type))
UNION ALL SELECT 'UNKNOWN_CUSTOMER', (SELECT count(*) FROM ledger_entries e WHERE NOT EXISTS
          (SELECT 1 FROM cc WHERE cc.customer = e.customer))
