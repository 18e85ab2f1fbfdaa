-- Ticket time texts that give no event time.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
         THEN try_strptime(ticket_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END AS ev
  FROM tickets
)
SELECT ticket_time, count(*) AS ticket_count FROM t
WHERE ticket_time IS NOT NULL AND ev IS NULL GROUP BY ticket_time
