-- Distinct ticket plates and those in the vehicle register.
SELECT count(*) AS total_plates, count(p.k) AS valid_plates, count(*) - count(p.k) AS missing_plates
FROM (SELECT DISTINCT license_plate AS k FROM tickets) c
LEFT JOIN (SELECT DISTINCT license_plate AS k FROM automobiles) p ON p.k = c.k
