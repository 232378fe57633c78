-- Carriers that are exactly SPD or LTL.
SELECT DISTINCT submission_id, carrier_type, coalesce(carrier_type IN ('SPD', 'LTL'), false) AS carrier_ok FROM submissions
