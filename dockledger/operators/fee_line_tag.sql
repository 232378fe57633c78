-- add_fee events with the rank of the tab they were entered under.
SELECT DISTINCT session_id, event_seq, department,
  CAST(CASE department WHEN 'Receiving' THEN 1 WHEN 'Shipping' THEN 2 WHEN 'Crossdock' THEN 3 END AS INTEGER) AS dept_rank,
  fee_type, quantity FROM draft_events WHERE kind = 'add_fee'
