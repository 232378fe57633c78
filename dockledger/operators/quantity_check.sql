-- Quantities that are whole numbers of at least one.
SELECT DISTINCT submission_id, add_seq, quantity, coalesce(quantity >= 1, false) AS quantity_ok FROM fee_lines
