-- Lines whose submission never arrived.
WITH l AS (SELECT DISTINCT submission_id, add_seq, quantity FROM fee_lines)
SELECT submission_id, count(*) AS n_lines, sum(quantity) AS total_quantity FROM l
WHERE submission_id NOT IN (SELECT submission_id FROM submissions WHERE submission_id IS NOT NULL)
GROUP BY submission_id
