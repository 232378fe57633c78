-- Receiving, Shipping and Crossdock lines of present submissions with the tab rank.
WITH s AS (SELECT DISTINCT submission_id FROM submissions), l AS (SELECT DISTINCT * FROM fee_lines)
SELECT submission_id, department,
       CAST(CASE department WHEN 'Receiving' THEN 1 WHEN 'Shipping' THEN 2 ELSE 3 END AS INTEGER) AS dept_rank,
       add_seq, fee_type, quantity
FROM l WHERE department IN ('Receiving', 'Shipping', 'Crossdock') AND submission_id IN (SELECT submission_id FROM s)
