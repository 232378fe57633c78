-- Sessions ending with fees entered but not submitted successfully.
WITH 
ev AS (SELECT DISTINCT * FROM draft_events),
cc AS (SELECT DISTINCT customer FROM customer_catalog WHERE customer IS NOT NULL),
fc AS (SELECT department, fee_type, min(dept_rank) AS dept_rank FROM fee_catalog GROUP BY 1, 2),
f AS (SELECT ev.*, fc.dept_rank,
        coalesce(ev.kind = 'set_header' AND ev.customer IN (SELECT customer FROM cc) AND ev.carrier_type IN ('SPD', 'LTL'), false) AS hdr_ok,
        coalesce(ev.kind = 'add_fee' AND fc.fee_type IS NOT NULL AND ev.quantity >= 1, false) AS fee_applied
      FROM ev LEFT JOIN fc ON ev.department = fc.department AND ev.fee_type = fc.fee_type),
cur AS (SELECT f.*,
          last_value(CASE WHEN hdr_ok THEN {'customer': customer, 'reference_number': reference_number, 'carrier_type': carrier_type} END IGNORE NULLS) OVER w AS h,
          last_value(CASE WHEN kind = 'set_notes' THEN {'v': coalesce(notes, '')} END IGNORE NULLS) OVER w AS nt,
          last_value(CASE WHEN kind = 'set_file' THEN {'v': nullif(file_name, '')} END IGNORE NULLS) OVER w AS fl
        FROM f WINDOW w AS (PARTITION BY session_id ORDER BY event_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
st AS (SELECT cur.*,
          CASE WHEN h IS NULL THEN (SELECT min(customer) FROM cc) ELSE h.customer END AS cur_customer,
          CASE WHEN h IS NULL THEN '' ELSE h.reference_number END AS cur_ref,
          CASE WHEN h IS NULL THEN 'SPD' ELSE h.carrier_type END AS cur_carrier,
          coalesce(nt.v, '') AS cur_notes, fl.v AS cur_file
        FROM cur),
cl AS (SELECT st.*, kind = 'submit' AND NOT (cur_ref IS NULL OR NOT regexp_matches(cur_ref, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS closing FROM st),
sg AS (SELECT cl.*, coalesce(sum(CASE WHEN closing THEN 1 ELSE 0 END) OVER (PARTITION BY session_id ORDER BY event_seq
          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg FROM cl),
fees AS (SELECT session_id, seg, event_seq, event_time, department, dept_rank, fee_type, quantity FROM sg WHERE fee_applied),
segstats AS (SELECT session_id, seg, count(*) AS n, min(event_seq) AS first_seq FROM fees GROUP BY 1, 2),
subs AS (SELECT sg.*, CASE WHEN NOT closing THEN 'REFERENCE_REQUIRED' WHEN coalesce(ss.n, 0) > 0 THEN 'ACCEPTED' ELSE 'NO_FEES' END AS status,
           CASE WHEN closing AND coalesce(ss.n, 0) > 0 THEN ss.n ELSE 0 END AS fee_count, ss.first_seq
         FROM sg LEFT JOIN segstats ss USING (session_id, seg) WHERE sg.kind = 'submit'),
closed AS (SELECT session_id, count(*) FILTER (WHERE closing) AS nc FROM sg GROUP BY 1),
pending AS (SELECT fees.* FROM fees JOIN closed USING (session_id) WHERE fees.seg = closed.nc),
p AS (SELECT session_id, count(*) AS n_pending, sum(quantity) AS total_quantity FROM pending GROUP BY 1),
last AS (SELECT session_id, max(event_time) AS last_event_time, max(event_seq) AS s FROM st GROUP BY 1)
SELECT p.session_id, n_pending, total_quantity, last_event_time, (st.cur_ref IS NULL OR NOT regexp_matches(st.cur_ref, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS reference_blank
FROM p JOIN last USING (session_id) JOIN st ON st.session_id = last.session_id AND st.event_seq = last.s
