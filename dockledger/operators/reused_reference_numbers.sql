-- References carried by two or more work orders.
SELECT reference_number, count(DISTINCT wo_number) AS n_orders, list_sort(list(DISTINCT customer)) AS customers,
       min(submitted_at) AS first_at, max(submitted_at) AS last_at
FROM ledger_entries WHERE wo_number IS NOT NULL GROUP BY 1 HAVING count(DISTINCT wo_number) >= 2
