-- Submission ids delivered in two or more rows, and whether every copy agrees (nulls equal).
SELECT submission_id, count(*) AS n_copies,
       count(DISTINCT {'t': submitted_at, 'c': customer, 'r': reference_number, 'k': carrier_type, 'n': notes, 'f': file_name}) = 1 AS identical
FROM submissions GROUP BY submission_id HAVING count(*) >= 2
