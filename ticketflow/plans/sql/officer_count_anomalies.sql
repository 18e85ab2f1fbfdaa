-- Officer-months far from the officer's own monthly mean.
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
m AS (SELECT officer_id, CAST(year(ev) AS INTEGER) AS year, CAST(month(ev) AS INTEGER) AS month, count(*) AS ticket_count
      FROM v WHERE ev IS NOT NULL GROUP BY 1, 2, 3),
s AS (SELECT *, avg(ticket_count) OVER w AS mu, stddev_pop(ticket_count) OVER w AS sd FROM m
      WINDOW w AS (PARTITION BY officer_id))
SELECT officer_id, year, month, ticket_count,
  CASE WHEN sd > 0 THEN (ticket_count - mu) / sd END AS z_score,
  coalesce(abs(CASE WHEN sd > 0 THEN (ticket_count - mu) / sd END) > 3, false) AS is_anomaly
FROM s
