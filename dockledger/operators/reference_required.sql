-- Blank references by the str.strip rule.
SELECT DISTINCT submission_id, reference_number, (reference_number IS NULL OR NOT regexp_matches(reference_number, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')) AS is_blank FROM submissions
