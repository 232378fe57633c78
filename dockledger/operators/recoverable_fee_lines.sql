-- Lines that become ledger rows once letter case and white space are corrected to the only value they can mean.
WITH
loose AS (SELECT t, translate(regexp_replace(regexp_replace(t, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
                 '[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
          FROM (SELECT customer AS t FROM submissions UNION SELECT carrier_type FROM submissions UNION SELECT department FROM fee_lines UNION SELECT fee_type FROM fee_lines
                UNION SELECT customer FROM customer_catalog UNION SELECT department FROM fee_catalog UNION SELECT fee_type FROM fee_catalog UNION VALUES ('SPD'), ('LTL'))),
cc AS (SELECT DISTINCT customer, key FROM customer_catalog JOIN loose ON customer = t),
ca AS (SELECT t AS carrier, key FROM loose WHERE t IN ('SPD', 'LTL')),
fc AS (SELECT DISTINCT department, fee_type, d.key AS dkey, f.key AS fkey FROM fee_catalog JOIN loose d ON department = d.t JOIN loose f ON fee_type = f.t),
s AS (SELECT DISTINCT submission_id, reference_number, customer, carrier_type FROM submissions
      WHERE regexp_matches(reference_number, '[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')),
cmap AS (SELECT t, coalesce(max(customer) FILTER (WHERE customer = t), CASE WHEN count(*) = 1 THEN max(customer) END) AS fixed FROM loose JOIN cc USING (key) GROUP BY t),
amap AS (SELECT t, max(carrier) AS fixed FROM loose JOIN ca USING (key) GROUP BY t),
fmap AS (SELECT d.t AS dt, f.t AS ft, coalesce(max({'d': department, 'f': fee_type}) FILTER (WHERE department = d.t AND fee_type = f.t),
                CASE WHEN count(*) = 1 THEN max({'d': department, 'f': fee_type}) END) AS fixed
         FROM loose d JOIN fc ON d.key = dkey JOIN loose f ON f.key = fkey GROUP BY ALL),
l AS (SELECT DISTINCT submission_id, add_seq, department, fee_type, quantity FROM fee_lines WHERE quantity >= 1),
r AS (SELECT submission_id, add_seq, c.fixed AS customer, a.fixed AS carrier_type, p.fixed.d AS department, p.fixed.f AS fee_type, quantity,
        list_filter([CASE WHEN s.customer <> c.fixed THEN 'customer' END, CASE WHEN s.carrier_type <> a.fixed THEN 'carrier_type' END,
                     CASE WHEN l.department <> p.fixed.d THEN 'department' END, CASE WHEN l.fee_type <> p.fixed.f THEN 'fee_type' END], lambda x: x IS NOT NULL) AS corrected
      FROM s JOIN l USING (submission_id) JOIN cmap c ON c.t = s.customer JOIN amap a ON a.t = s.carrier_type JOIN fmap p ON p.dt = l.department AND p.ft = l.fee_type
      WHERE c.fixed IS NOT NULL AND p.fixed IS NOT NULL)
SELECT * FROM r WHERE len(corrected) > 0
