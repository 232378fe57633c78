-- The allowed (department, fee) pairs with the rank.
SELECT department, min(dept_rank) AS dept_rank, fee_type FROM fee_catalog
WHERE department IS NOT NULL AND fee_type IS NOT NULL GROUP BY department, fee_type
