-- Per source file: rows, distinct and null ids, unparsed times and event-time span.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
         THEN try_strptime(ticket_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END AS ev
  FROM tickets
)
SELECT source_file, min(loaded_at) AS loaded_at, count(*) AS rows, count(DISTINCT id) AS distinct_ids,
  count(*) FILTER (WHERE id IS NULL) AS null_ids,
  count(*) FILTER (WHERE ticket_time IS NOT NULL AND ev IS NULL) AS unparsed_times,
  min(ev) AS min_event_time, max(ev) AS max_event_time
FROM t GROUP BY source_file
