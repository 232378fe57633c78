-- Every fee label once with its sorted departments.
SELECT fee_type, count(DISTINCT department) AS n_departments, list_sort(list(DISTINCT department)) AS departments
FROM fee_catalog WHERE department IS NOT NULL AND fee_type IS NOT NULL GROUP BY fee_type
