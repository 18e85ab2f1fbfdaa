-- Ticket officer ids of no police officer, and whether someone else holds them.
SELECT officer_id, count(*) AS ticket_count,
  officer_id IN (SELECT id FROM people WHERE profession <> 'Police Officer') AS in_people
FROM tickets
WHERE officer_id IS NOT NULL
  AND officer_id NOT IN (SELECT id FROM people WHERE profession = 'Police Officer')
GROUP BY officer_id
