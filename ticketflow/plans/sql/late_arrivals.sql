-- Per UTC load date: loaded, late and unparsed tickets, and the largest lag in days.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
         THEN try_strptime(ticket_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END AS ev
  FROM tickets
)
SELECT CAST(timezone('UTC', loaded_at) AS DATE) AS load_date, count(*) AS loaded_tickets,
  count(*) FILTER (WHERE epoch_us(timezone('UTC', loaded_at)) - epoch_us(ev) > 604800000000) AS late_tickets,
  count(*) FILTER (WHERE ev IS NULL) AS unparsed,
  CAST(floor(max(epoch_us(timezone('UTC', loaded_at)) - epoch_us(ev)) / 86400000000) AS BIGINT) AS max_lag_days
FROM t GROUP BY 1
