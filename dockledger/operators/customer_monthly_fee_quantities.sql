-- Billing totals per customer, month, department and fee.
SELECT customer, CAST(date_trunc('month', submitted_at) AS DATE) AS month, department, fee_type, count(*) AS n_lines,
       sum(quantity) AS total_quantity, count(DISTINCT work_order_id) AS n_orders
FROM ledger_entries GROUP BY 1, 2, 3, 4
