-- Submissions stamped earlier than a smaller id.
WITH s AS (SELECT DISTINCT submission_id, date_trunc('second', submitted_at) AS submitted_at FROM submissions),
p AS (SELECT *, max(submitted_at) OVER (ORDER BY submission_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM s)
SELECT submission_id, submitted_at, prior_max, CAST((epoch_us(prior_max) - epoch_us(submitted_at)) // 1000000 AS BIGINT) AS lateness_seconds
FROM p WHERE submitted_at < prior_max
