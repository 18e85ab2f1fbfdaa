-- Distinct vehicle owners and those in the people register.
SELECT count(*) AS total_owners, count(p.k) AS valid_owners, count(*) - count(p.k) AS missing_owners
FROM (SELECT DISTINCT person_id AS k FROM automobiles) c
LEFT JOIN (SELECT DISTINCT id AS k FROM people) p ON p.k = c.k
