-- Each customer's ledger history.
SELECT customer, min(submitted_at) AS first_order_at, max(submitted_at) AS last_order_at,
       count(DISTINCT work_order_id) AS n_orders, count(*) AS n_lines, sum(quantity) AS total_quantity,
       count(DISTINCT CAST(submitted_at AS DATE)) AS active_days FROM ledger_entries GROUP BY 1
