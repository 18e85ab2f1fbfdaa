-- Every column of the three tables with its position, type and the table's row count.
SELECT 'tickets' AS table_name, 'id' AS column_name, CAST(1 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'license_plate' AS column_name, CAST(2 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'officer_id' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'recorded_mph_over_limit' AS column_name, CAST(4 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'school_zone_ind' AS column_name, CAST(5 AS INTEGER) AS position, 'boolean' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'speed_limit' AS column_name, CAST(6 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'ticket_time' AS column_name, CAST(7 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'work_zone_ind' AS column_name, CAST(8 AS INTEGER) AS position, 'boolean' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'source_file' AS column_name, CAST(9 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'tickets' AS table_name, 'loaded_at' AS column_name, CAST(10 AS INTEGER) AS position, 'timestamp' AS data_type, (SELECT count(*) FROM tickets) AS row_count
UNION ALL SELECT 'people' AS table_name, 'id' AS column_name, CAST(1 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'people' AS table_name, 'first_name' AS column_name, CAST(2 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'people' AS table_name, 'last_name' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'people' AS table_name, 'sex' AS column_name, CAST(4 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'people' AS table_name, 'address' AS column_name, CAST(5 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'people' AS table_name, 'phone_number' AS column_name, CAST(6 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'people' AS table_name, 'profession' AS column_name, CAST(7 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'people' AS table_name, 'company' AS column_name, CAST(8 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'people' AS table_name, 'date_of_birth' AS column_name, CAST(9 AS INTEGER) AS position, 'date' AS data_type, (SELECT count(*) FROM people) AS row_count
UNION ALL SELECT 'automobiles' AS table_name, 'person_id' AS column_name, CAST(1 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM automobiles) AS row_count
UNION ALL SELECT 'automobiles' AS table_name, 'license_plate' AS column_name, CAST(2 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM automobiles) AS row_count
UNION ALL SELECT 'automobiles' AS table_name, 'vin' AS column_name, CAST(3 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM automobiles) AS row_count
UNION ALL SELECT 'automobiles' AS table_name, 'color' AS column_name, CAST(4 AS INTEGER) AS position, 'string' AS data_type, (SELECT count(*) FROM automobiles) AS row_count
UNION ALL SELECT 'automobiles' AS table_name, 'year' AS column_name, CAST(5 AS INTEGER) AS position, 'bigint' AS data_type, (SELECT count(*) FROM automobiles) AS row_count
