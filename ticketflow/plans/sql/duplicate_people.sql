-- Person ids stored more than once and their distinct row counts.
SELECT id, sum(n) AS row_count, count(*) AS distinct_rows
FROM (SELECT id, first_name, last_name, sex, address, phone_number, profession, company, date_of_birth, count(*) AS n FROM people GROUP BY ALL)
GROUP BY id HAVING sum(n) > 1
