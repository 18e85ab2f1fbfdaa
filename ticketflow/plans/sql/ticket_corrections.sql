-- Ticket ids stored in more than one version, with the fields that differ between versions.
WITH v AS (
  SELECT id, license_plate, officer_id, recorded_mph_over_limit, school_zone_ind, speed_limit, ticket_time,
    work_zone_ind, min(loaded_at) AS f, max(loaded_at) AS l
  FROM tickets WHERE id IS NOT NULL
  GROUP BY id, license_plate, officer_id, recorded_mph_over_limit, school_zone_ind, speed_limit, ticket_time, work_zone_ind
)
SELECT id, count(*) AS versions, min(f) AS first_loaded_at, max(l) AS last_loaded_at,
  list_filter([
    CASE WHEN count(DISTINCT license_plate) + CAST(count(*) > count(license_plate) AS INTEGER) > 1 THEN 'license_plate' END,
    CASE WHEN count(DISTINCT officer_id) + CAST(count(*) > count(officer_id) AS INTEGER) > 1 THEN 'officer_id' END,
    CASE WHEN count(DISTINCT recorded_mph_over_limit) + CAST(count(*) > count(recorded_mph_over_limit) AS INTEGER) > 1 THEN 'recorded_mph_over_limit' END,
    CASE WHEN count(DISTINCT school_zone_ind) + CAST(count(*) > count(school_zone_ind) AS INTEGER) > 1 THEN 'school_zone_ind' END,
    CASE WHEN count(DISTINCT speed_limit) + CAST(count(*) > count(speed_limit) AS INTEGER) > 1 THEN 'speed_limit' END,
    CASE WHEN count(DISTINCT ticket_time) + CAST(count(*) > count(ticket_time) AS INTEGER) > 1 THEN 'ticket_time' END,
    CASE WHEN count(DISTINCT work_zone_ind) + CAST(count(*) > count(work_zone_ind) AS INTEGER) > 1 THEN 'work_zone_ind' END
  ], lambda x: x IS NOT NULL) AS changed_fields
FROM v GROUP BY id HAVING count(*) > 1
