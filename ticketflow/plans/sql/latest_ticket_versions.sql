-- Latest loaded version of each ticket id; rows without id all stay.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, source_file DESC NULLS LAST,
    id DESC NULLS LAST, license_plate DESC NULLS LAST, officer_id DESC NULLS LAST,
    recorded_mph_over_limit DESC NULLS LAST, school_zone_ind DESC NULLS LAST, speed_limit DESC NULLS LAST,
    ticket_time DESC NULLS LAST, work_zone_ind DESC NULLS LAST, source_file DESC NULLS LAST,
    loaded_at DESC NULLS LAST) AS rn
  FROM tickets WHERE id IS NOT NULL
)
SELECT id, license_plate, officer_id, recorded_mph_over_limit, school_zone_ind, speed_limit, ticket_time, work_zone_ind, source_file, loaded_at FROM r WHERE rn = 1
UNION ALL
SELECT id, license_plate, officer_id, recorded_mph_over_limit, school_zone_ind, speed_limit, ticket_time, work_zone_ind, source_file, loaded_at FROM tickets WHERE id IS NULL
