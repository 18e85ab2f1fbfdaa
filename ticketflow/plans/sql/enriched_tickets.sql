-- Valid tickets with event time, calendar parts, fee and owner.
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
SELECT v.id, v.license_plate, v.officer_id, v.recorded_mph_over_limit, v.speed_limit, v.ev AS event_time,
  CAST(year(v.ev) AS INTEGER) AS year, CAST(month(v.ev) AS INTEGER) AS month,
  CAST(CASE WHEN v.school_zone_ind IS NULL OR v.work_zone_ind IS NULL THEN 0
            WHEN v.school_zone_ind AND v.work_zone_ind THEN 120
            WHEN v.school_zone_ind OR v.work_zone_ind THEN 60 ELSE 30 END AS INTEGER) AS fee,
  o.person_id, o.first_name, o.last_name
FROM v LEFT JOIN (SELECT a.license_plate, a.person_id, p.first_name, p.last_name
                  FROM automobiles a JOIN people p ON p.id = a.person_id) o
  ON o.license_plate = v.license_plate
