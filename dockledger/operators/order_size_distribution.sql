-- Work orders per line count.
WITH o AS (SELECT wo_number, count(*) AS n_lines, sum(quantity) AS q FROM ledger_entries WHERE wo_number IS NOT NULL GROUP BY 1)
SELECT n_lines, count(*) AS n_orders, sum(q) AS total_quantity FROM o GROUP BY 1
