-- Per owner id, monthly fees and their running total.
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
mf AS (
  SELECT a.person_id, CAST(year(v.ev) AS INTEGER) AS year, CAST(month(v.ev) AS INTEGER) AS month,
    CAST(sum(CAST(CASE WHEN v.school_zone_ind IS NULL OR v.work_zone_ind IS NULL THEN 0
            WHEN v.school_zone_ind AND v.work_zone_ind THEN 120
            WHEN v.school_zone_ind OR v.work_zone_ind THEN 60 ELSE 30 END AS INTEGER)) AS BIGINT) AS monthly_fees
  FROM v JOIN automobiles a ON a.license_plate = v.license_plate JOIN people p ON p.id = a.person_id
  WHERE v.ev IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, CAST(sum(monthly_fees) OVER (PARTITION BY person_id ORDER BY year, month
  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_fees
FROM mf
