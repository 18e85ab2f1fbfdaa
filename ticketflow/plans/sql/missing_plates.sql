-- Ticket plates missing from the register, with near matches by shape.
SELECT license_plate, count(*) AS ticket_count,
  upper(regexp_replace(license_plate, '\s+', '', 'g')) IN
    (SELECT upper(regexp_replace(license_plate, '\s+', '', 'g')) FROM automobiles) AS near_match
FROM tickets
WHERE license_plate IS NOT NULL AND license_plate NOT IN (SELECT license_plate FROM automobiles)
GROUP BY license_plate
