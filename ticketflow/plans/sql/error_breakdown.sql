-- Rows failing each rule label.
WITH t AS (
  SELECT *, CASE WHEN regexp_full_match(ticket_time, '\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?')
         THEN try_strptime(ticket_time, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']) END AS ev
  FROM tickets
),
e AS (SELECT unnest(list_filter([
    CASE WHEN id IS NULL THEN 'Missing ticket ID' END,
    CASE WHEN license_plate IS NULL THEN 'Missing license plate' END,
    CASE WHEN officer_id IS NULL THEN 'Missing officer ID' END,
    CASE WHEN speed_limit IS NULL THEN 'Missing speed limit' END,
    CASE WHEN ticket_time IS NULL THEN 'Missing timestamp' END,
    CASE WHEN year(ev) < 2020 THEN 'Invalid year (before 2020)' END,
    CASE WHEN year(ev) > 2024 THEN 'Invalid future date' END,
    CASE WHEN school_zone_ind IS NULL THEN 'Missing school zone indicator' END,
    CASE WHEN work_zone_ind IS NULL THEN 'Missing work zone indicator' END
  ], lambda x: x IS NOT NULL)) AS error_type FROM t)
SELECT error_type, count(*) AS count FROM e GROUP BY error_type
ORDER BY count DESC, error_type
