-- Each month's count against the preceding calendar month's.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
         THEN try_strptime(ticket_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END AS ev
  FROM tickets
),
v AS (
  SELECT * FROM t
  WHERE id IS NOT NULL AND license_plate IS NOT NULL AND officer_id IS NOT NULL
    AND speed_limit IS NOT NULL AND ticket_time IS NOT NULL
    AND coalesce(year(ev) >= 2020, true) AND coalesce(year(ev) <= 2024, true)
    AND school_zone_ind IS NOT NULL AND work_zone_ind IS NOT NULL
),
mm AS (SELECT CAST(year(ev) AS INTEGER) AS year, CAST(month(ev) AS INTEGER) AS month, count(*) AS ticket_count,
         year(ev) * 12 + month(ev) - 1 AS idx
       FROM v WHERE ev IS NOT NULL GROUP BY 1, 2, 4)
SELECT c.year, c.month, c.ticket_count, p.ticket_count AS prev_count, c.ticket_count - p.ticket_count AS change,
  CAST(round(CAST((c.ticket_count - p.ticket_count) AS DECIMAL(38,6)) * 100 / p.ticket_count, 2) AS DOUBLE) AS change_pct
FROM mm c LEFT JOIN mm p ON p.idx = c.idx - 1
