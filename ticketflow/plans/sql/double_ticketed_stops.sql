-- Stops with two or more tickets: each at most ten minutes after the plate's ticket before it.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC NULLS LAST,
    license_plate DESC NULLS LAST, officer_id DESC NULLS LAST, recorded_mph_over_limit DESC NULLS LAST,
    school_zone_ind DESC NULLS LAST, speed_limit DESC NULLS LAST, ticket_time DESC NULLS LAST,
    work_zone_ind DESC NULLS LAST) AS rn,
    CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}')
         THEN try_strptime(ticket_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S']) END AS ev
  FROM tickets WHERE id IS NOT NULL
), v AS (
  SELECT * FROM r WHERE rn = 1 AND year(ev) BETWEEN 2020 AND 2024 AND license_plate IS NOT NULL AND officer_id IS NOT NULL
    AND speed_limit IS NOT NULL AND school_zone_ind IS NOT NULL AND work_zone_ind IS NOT NULL
), g AS (
  SELECT *, CASE WHEN ev - lag(ev) OVER w <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS begins FROM v
  WINDOW w AS (PARTITION BY license_plate ORDER BY ev, id)
), s AS (
  SELECT *, sum(begins) OVER (PARTITION BY license_plate ORDER BY ev, id ROWS UNBOUNDED PRECEDING) AS stop FROM g
)
SELECT license_plate, min(ev) AS first_time, max(ev) AS last_time, count(*) AS ticket_count, list_sort(list(id)) AS ticket_ids
FROM s GROUP BY license_plate, stop HAVING count(*) > 1
