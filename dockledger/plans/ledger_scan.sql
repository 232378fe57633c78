-- The whole stored ledger.
SELECT work_order_id, submitted_at, reference_number, department, customer, carrier_type, fee_type, quantity, notes,
       file_link, wo_number, line_no, submission_id, batch_id FROM ledger_entries
