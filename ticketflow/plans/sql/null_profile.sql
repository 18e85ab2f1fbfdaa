-- Null counts and shares for every column of the three tables.
SELECT table_name, column_name, null_count, row_count,
  CASE WHEN row_count > 0 THEN CAST(round(CAST(null_count AS DECIMAL(38,6)) * 100 / row_count, 2) AS DOUBLE) END AS null_pct
FROM (
SELECT 'tickets' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'license_plate' AS column_name, count(*) FILTER (WHERE license_plate IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'officer_id' AS column_name, count(*) FILTER (WHERE officer_id IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'recorded_mph_over_limit' AS column_name, count(*) FILTER (WHERE recorded_mph_over_limit IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'school_zone_ind' AS column_name, count(*) FILTER (WHERE school_zone_ind IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'speed_limit' AS column_name, count(*) FILTER (WHERE speed_limit IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'ticket_time' AS column_name, count(*) FILTER (WHERE ticket_time IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'work_zone_ind' AS column_name, count(*) FILTER (WHERE work_zone_ind IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'source_file' AS column_name, count(*) FILTER (WHERE source_file IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'tickets' AS table_name, 'loaded_at' AS column_name, count(*) FILTER (WHERE loaded_at IS NULL) AS null_count, count(*) AS row_count FROM tickets
UNION ALL SELECT 'people' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'people' AS table_name, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'people' AS table_name, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'people' AS table_name, 'sex' AS column_name, count(*) FILTER (WHERE sex IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'people' AS table_name, 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'people' AS table_name, 'phone_number' AS column_name, count(*) FILTER (WHERE phone_number IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'people' AS table_name, 'profession' AS column_name, count(*) FILTER (WHERE profession IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'people' AS table_name, 'company' AS column_name, count(*) FILTER (WHERE company IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'people' AS table_name, 'date_of_birth' AS column_name, count(*) FILTER (WHERE date_of_birth IS NULL) AS null_count, count(*) AS row_count FROM people
UNION ALL SELECT 'automobiles' AS table_name, 'person_id' AS column_name, count(*) FILTER (WHERE person_id IS NULL) AS null_count, count(*) AS row_count FROM automobiles
UNION ALL SELECT 'automobiles' AS table_name, 'license_plate' AS column_name, count(*) FILTER (WHERE license_plate IS NULL) AS null_count, count(*) AS row_count FROM automobiles
UNION ALL SELECT 'automobiles' AS table_name, 'vin' AS column_name, count(*) FILTER (WHERE vin IS NULL) AS null_count, count(*) AS row_count FROM automobiles
UNION ALL SELECT 'automobiles' AS table_name, 'color' AS column_name, count(*) FILTER (WHERE color IS NULL) AS null_count, count(*) AS row_count FROM automobiles
UNION ALL SELECT 'automobiles' AS table_name, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS null_count, count(*) AS row_count FROM automobiles
)
