-- Work orders filed under reference po-1001, ignoring surrounding whitespace.
SELECT work_order_id, min(customer) AS customer, min(submitted_at) AS submitted_at, reference_number,
       count(*) AS n_lines, sum(quantity) AS total_quantity
FROM ledger_entries WHERE regexp_replace(reference_number, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = 'po-1001' GROUP BY work_order_id, reference_number
