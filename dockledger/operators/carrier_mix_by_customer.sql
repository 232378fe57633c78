-- SPD and LTL orders per customer.
WITH o AS (SELECT customer, wo_number, bool_or(carrier_type = 'SPD') AS spd, bool_or(carrier_type = 'LTL') AS ltl
           FROM ledger_entries WHERE wo_number IS NOT NULL GROUP BY 1, 2)
SELECT customer, count(*) AS n_orders, count(*) FILTER (WHERE spd) AS n_spd, count(*) FILTER (WHERE ltl) AS n_ltl,
       CAST(count(*) FILTER (WHERE ltl) AS DOUBLE) / count(*) AS ltl_share FROM o GROUP BY 1
