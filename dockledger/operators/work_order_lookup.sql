-- Every line of work order WO-000042.
SELECT work_order_id, line_no, department, fee_type, quantity, customer, reference_number, submitted_at
FROM ledger_entries WHERE work_order_id = 'WO-000042'
