-- Feed records whose device is NULL or not in the registry.
WITH a AS (
  SELECT 'vehicle_data' AS table_name, deviceId, "timestamp" FROM vehicle_data
  UNION ALL
  SELECT 'gps_data' AS table_name, deviceId, "timestamp" FROM gps_data
  UNION ALL
  SELECT 'traffic_data' AS table_name, deviceId, "timestamp" FROM traffic_data
  UNION ALL
  SELECT 'weather_data' AS table_name, deviceId, "timestamp" FROM weather_data
  UNION ALL
  SELECT 'emergency_data' AS table_name, deviceId, "timestamp" FROM emergency_data
)
SELECT table_name, deviceId, count(*) AS n_rows, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp
FROM a
WHERE deviceId IS NULL OR deviceId NOT IN (SELECT deviceId FROM device_routes)
GROUP BY 1, 2
