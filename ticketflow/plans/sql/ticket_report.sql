-- The three answers: top officer, top three months, top ten payers.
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
), officers AS (SELECT id, first_name, last_name FROM people WHERE profession = 'Police Officer'), counts AS (
  SELECT v.officer_id, o.first_name, o.last_name, count(*) AS ticket_count
  FROM v JOIN officers o ON o.id = v.officer_id
  GROUP BY v.officer_id, o.first_name, o.last_name
),
pairs AS (
  SELECT a.person_id, p.first_name, p.last_name, CAST(CASE WHEN school_zone_ind IS NULL OR work_zone_ind IS NULL THEN 0
            WHEN school_zone_ind AND work_zone_ind THEN 120
            WHEN school_zone_ind OR work_zone_ind THEN 60 ELSE 30 END AS INTEGER) AS fee
  FROM v JOIN automobiles a ON a.license_plate = v.license_plate
         JOIN people p ON p.id = a.person_id
), totals AS (
  SELECT person_id, first_name, last_name, CAST(sum(fee) AS BIGINT) AS total_fees_paid,
         count(*) AS number_of_tickets
  FROM pairs GROUP BY person_id, first_name, last_name
), m AS (
  SELECT CAST(year(ev) AS INTEGER) AS year, CAST(month(ev) AS INTEGER) AS month, count(*) AS ticket_count
  FROM v GROUP BY 1, 2
),
o1 AS (SELECT 'top_officer' AS question, 1 AS rank, officer_id AS key, ticket_count AS value
       FROM counts ORDER BY ticket_count DESC, officer_id, first_name, last_name LIMIT 1),
o2 AS (SELECT 'top_months' AS question,
         row_number() OVER (ORDER BY ticket_count DESC, year NULLS FIRST, month NULLS FIRST) AS rank,
         CAST(year AS VARCHAR) || CAST(month AS VARCHAR) AS key, ticket_count AS value FROM m
       ORDER BY rank LIMIT 3),
o3 AS (SELECT 'top_payers' AS question,
         row_number() OVER (ORDER BY total_fees_paid DESC, person_id, first_name, last_name) AS rank,
         person_id AS key, total_fees_paid AS value FROM totals ORDER BY rank LIMIT 10)
SELECT question, CAST(rank AS INTEGER) AS rank, key, CAST(value AS BIGINT) AS value FROM (
  SELECT * FROM o1 UNION ALL SELECT * FROM o2 UNION ALL SELECT * FROM o3)
