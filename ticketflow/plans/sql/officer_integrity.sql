-- Distinct ticket officer ids and those of police officers.
SELECT count(*) AS total_officers, count(p.k) AS valid_officers, count(*) - count(p.k) AS missing_officers
FROM (SELECT DISTINCT officer_id AS k FROM tickets) c
LEFT JOIN (SELECT DISTINCT id AS k FROM people WHERE profession = 'Police Officer') p ON p.k = c.k
