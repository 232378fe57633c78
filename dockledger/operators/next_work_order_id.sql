-- Largest stored number plus one.
SELECT coalesce(max(wo_number), 0) + 1 AS next_number, printf('WO-%06d', coalesce(max(wo_number), 0) + 1) AS next_id,
       count(*) FILTER (WHERE wo_number IS NULL) AS n_quarantined FROM ledger_entries
