-- A ledger created over the stored rows and initialised again holds every stored row.
SELECT submitted_at, work_order_id, reference_number, department, customer, carrier_type, fee_type, quantity, notes, file_link, wo_number, line_no, submission_id, batch_id FROM ledger_entries
