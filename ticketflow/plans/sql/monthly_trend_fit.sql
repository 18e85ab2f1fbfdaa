-- Least-squares line through monthly valid-ticket counts.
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
m AS (SELECT CAST((year(ev) - 2020) * 12 + month(ev) - 1 AS DOUBLE) AS x, CAST(count(*) AS DOUBLE) AS c
      FROM v WHERE ev IS NOT NULL GROUP BY year(ev), month(ev))
SELECT count(*) AS months,
  CASE WHEN count(*) >= 2 THEN regr_slope(c, x) END AS slope,
  CASE WHEN count(*) >= 2 THEN regr_intercept(c, x) END AS intercept,
  CASE WHEN count(*) >= 2 AND var_pop(c) > 0 THEN power(corr(c, x), 2) END AS r2
FROM m
