-- Stored numbers rendered as ids.
SELECT wo_number, CASE WHEN wo_number IS NOT NULL THEN printf('WO-%06d', wo_number) END AS work_order_id FROM (SELECT DISTINCT wo_number FROM ledger_entries WHERE wo_number IS NOT NULL)
