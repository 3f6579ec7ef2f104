-- Per landed table: rows, ids, devices and event-time range.
SELECT 'vehicle_data' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT deviceId) AS n_devices, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp, count(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_timestamp FROM vehicle_data
UNION ALL
SELECT 'gps_data' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT deviceId) AS n_devices, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp, count(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_timestamp FROM gps_data
UNION ALL
SELECT 'traffic_data' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT deviceId) AS n_devices, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp, count(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_timestamp FROM traffic_data
UNION ALL
SELECT 'weather_data' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT deviceId) AS n_devices, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp, count(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_timestamp FROM weather_data
UNION ALL
SELECT 'emergency_data' AS table_name, count(*) AS n_rows, count(DISTINCT id) AS n_ids, count(DISTINCT deviceId) AS n_devices, min("timestamp") AS min_timestamp, max("timestamp") AS max_timestamp, count(*) FILTER (WHERE "timestamp" IS NULL) AS n_null_timestamp FROM emergency_data
