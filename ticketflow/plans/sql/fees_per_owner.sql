-- Fees and pairs per owner group.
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
), pairs AS (
  SELECT a.person_id, p.first_name, p.last_name, CAST(CASE WHEN school_zone_ind IS NULL OR work_zone_ind IS NULL THEN 0
            WHEN school_zone_ind AND work_zone_ind THEN 120
            WHEN school_zone_ind OR work_zone_ind THEN 60 ELSE 30 END AS INTEGER) AS fee
  FROM v JOIN automobiles a ON a.license_plate = v.license_plate
         JOIN people p ON p.id = a.person_id
), totals AS (
  SELECT person_id, first_name, last_name, CAST(sum(fee) AS BIGINT) AS total_fees_paid,
         count(*) AS number_of_tickets
  FROM pairs GROUP BY person_id, first_name, last_name
)
SELECT * FROM totals
