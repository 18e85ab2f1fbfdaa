-- Valid tickets per UTC date.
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
)
SELECT CAST(ev AS DATE) AS ticket_date, count(*) AS ticket_count FROM v GROUP BY 1
