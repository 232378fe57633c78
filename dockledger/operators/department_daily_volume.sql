-- Orders, lines and units per day and department.
SELECT CAST(submitted_at AS DATE) AS day, department, count(DISTINCT work_order_id) AS n_orders, count(*) AS n_lines,
       sum(quantity) AS total_quantity FROM ledger_entries GROUP BY 1, 2
