-- People whose profession resembles the officer role but is not exactly it.
SELECT DISTINCT id, profession, company FROM people
WHERE lower(trim(profession)) = 'police officer' AND profession <> 'Police Officer'
