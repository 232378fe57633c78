-- Units per customer and department tab.
SELECT customer,
  coalesce(sum(quantity) FILTER (WHERE department = 'Receiving'), 0) AS receiving_qty,
  coalesce(sum(quantity) FILTER (WHERE department = 'Shipping'), 0) AS shipping_qty,
  coalesce(sum(quantity) FILTER (WHERE department = 'Crossdock'), 0) AS crossdock_qty,
  coalesce(sum(quantity) FILTER (WHERE department IS NULL OR department NOT IN ('Receiving', 'Shipping', 'Crossdock')), 0) AS other_qty
FROM ledger_entries GROUP BY 1
