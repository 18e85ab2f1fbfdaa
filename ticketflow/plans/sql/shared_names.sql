-- Name pairs held by more than one id.
SELECT first_name, last_name, count(DISTINCT id) AS id_count FROM people
WHERE first_name IS NOT NULL AND last_name IS NOT NULL
GROUP BY first_name, last_name HAVING count(DISTINCT id) > 1
