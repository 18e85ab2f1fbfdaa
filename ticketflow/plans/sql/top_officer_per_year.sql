-- Per event year, the officer id with the most valid-ticket pairs.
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
), officers AS (SELECT id, first_name, last_name FROM people WHERE profession = 'Police Officer'),
c AS (SELECT CAST(year(v.ev) AS INTEGER) AS year, v.officer_id, count(*) AS ticket_count
      FROM v JOIN officers o ON o.id = v.officer_id WHERE v.ev IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY ticket_count DESC, officer_id) AS rn FROM c)
SELECT year, officer_id, ticket_count FROM r WHERE rn = 1
