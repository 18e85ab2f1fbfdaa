-- Each distinct ticket row once.
SELECT DISTINCT * FROM tickets
