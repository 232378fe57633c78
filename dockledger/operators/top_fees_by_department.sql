-- The ten fees with most units per department.
WITH t AS (SELECT department, fee_type, sum(quantity) AS total_quantity, count(*) AS n_lines FROM ledger_entries GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY total_quantity DESC NULLS LAST, n_lines DESC, fee_type COLLATE "binary" ASC) AS rank FROM t)
SELECT department, CAST(rank AS INTEGER) AS rank, fee_type, total_quantity, n_lines FROM r WHERE rank <= 10
