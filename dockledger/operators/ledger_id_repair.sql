-- Orders without a number or with another order's get the next free ones, oldest first.
WITH o AS (SELECT wo_number, work_order_id, reference_number, customer, carrier_type, notes, file_link, min(submitted_at) AS first_at FROM ledger_entries GROUP BY ALL),
s AS (SELECT *, row_number() OVER (ORDER BY first_at, reference_number NULLS FIRST, customer NULLS FIRST, carrier_type NULLS FIRST, notes NULLS FIRST,
                                   file_link NULLS FIRST, work_order_id NULLS FIRST, wo_number NULLS FIRST) AS age FROM o),
w AS (SELECT *, wo_number IS NULL OR age > min(age) OVER (PARTITION BY wo_number) AS wrong FROM s),
n AS (SELECT *, (SELECT coalesce(max(wo_number), 0) FROM ledger_entries) + row_number() OVER (PARTITION BY wrong ORDER BY age) AS new_number FROM w)
SELECT e.work_order_id AS old_id, n.wrong AS renumbered,
       e.* REPLACE (CASE WHEN n.wrong THEN printf('WO-%06d', n.new_number) ELSE e.work_order_id END AS work_order_id,
                    CASE WHEN n.wrong THEN n.new_number ELSE e.wo_number END AS wo_number)
FROM ledger_entries e JOIN n ON e.wo_number IS NOT DISTINCT FROM n.wo_number AND e.work_order_id IS NOT DISTINCT FROM n.work_order_id
 AND e.reference_number IS NOT DISTINCT FROM n.reference_number AND e.customer IS NOT DISTINCT FROM n.customer
 AND e.carrier_type IS NOT DISTINCT FROM n.carrier_type AND e.notes IS NOT DISTINCT FROM n.notes AND e.file_link IS NOT DISTINCT FROM n.file_link
