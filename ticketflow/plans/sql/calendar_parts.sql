-- Event time and calendar parts of every ticket.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
         THEN try_strptime(ticket_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END AS ev
  FROM tickets
)
SELECT id, ticket_time, ev AS event_time, CAST(year(ev) AS INTEGER) AS year, CAST(month(ev) AS INTEGER) AS month,
  CAST(year(ev) AS VARCHAR) || CAST(month(ev) AS VARCHAR) AS year_month,
  strftime(ev, '%b') AS month_name
FROM t
