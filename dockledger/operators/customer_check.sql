-- Customers that are exactly catalog codes.
SELECT DISTINCT submission_id, customer,
       coalesce(customer IN (SELECT customer FROM customer_catalog WHERE customer IS NOT NULL), false) AS customer_known
FROM submissions
