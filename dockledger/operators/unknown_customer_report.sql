-- Customer values that are not catalog codes.
WITH s AS (SELECT DISTINCT * FROM submissions)
SELECT customer, count(*) AS n_submissions, min(submitted_at) AS first_seen, max(submitted_at) AS last_seen
FROM s WHERE customer IS NULL OR customer NOT IN (SELECT customer FROM customer_catalog WHERE customer IS NOT NULL)
GROUP BY customer
