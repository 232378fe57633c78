-- The allowed customer codes.
SELECT DISTINCT customer FROM customer_catalog WHERE customer IS NOT NULL
