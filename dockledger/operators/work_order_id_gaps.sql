-- Runs of missing work order numbers.
WITH n AS (SELECT DISTINCT wo_number FROM ledger_entries WHERE wo_number IS NOT NULL),
x AS (SELECT wo_number, lead(wo_number) OVER (ORDER BY wo_number) AS nxt FROM n)
SELECT wo_number + 1 AS gap_start, nxt - 1 AS gap_end, nxt - wo_number - 1 AS n_missing FROM x WHERE nxt > wo_number + 1
