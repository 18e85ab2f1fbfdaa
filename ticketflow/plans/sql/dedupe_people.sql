-- Each distinct people row once.
SELECT DISTINCT * FROM people
