-- Events that change nothing, with the reason.
WITH cc AS (SELECT DISTINCT customer FROM customer_catalog WHERE customer IS NOT NULL),
fc AS (SELECT DISTINCT department, fee_type FROM fee_catalog),
ev AS (SELECT DISTINCT * FROM draft_events),
dup AS (SELECT event_seq, min(session_id) AS session_id, min(kind) AS kind, 'DUPLICATE' AS reason, count(*) - 1 AS n
        FROM draft_events GROUP BY event_seq HAVING count(*) > 1),
bad AS (SELECT event_seq, session_id, kind,
          CASE WHEN kind IS NULL OR kind NOT IN ('set_header', 'set_notes', 'set_file', 'add_fee', 'submit') THEN 'UNKNOWN_KIND'
               WHEN kind = 'set_header' AND NOT coalesce(customer IN (SELECT customer FROM cc) AND carrier_type IN ('SPD', 'LTL'), false) THEN 'INVALID_HEADER'
               WHEN kind = 'add_fee' AND NOT EXISTS (SELECT 1 FROM fc WHERE fc.department = ev.department AND fc.fee_type = ev.fee_type) THEN 'INVALID_FEE'
               WHEN kind = 'add_fee' AND NOT coalesce(quantity >= 1, false) THEN 'INVALID_QUANTITY' END AS reason,
          CAST(1 AS BIGINT) AS n FROM ev)
SELECT * FROM dup UNION ALL SELECT * FROM bad WHERE reason IS NOT NULL
