-- Ticks (device, exact event time) missing from at least one feed.
WITH k AS (
  SELECT DISTINCT deviceId, "timestamp", 'vehicle_data' AS f FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT DISTINCT deviceId, "timestamp", 'gps_data' AS f FROM gps_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT DISTINCT deviceId, "timestamp", 'traffic_data' AS f FROM traffic_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT DISTINCT deviceId, "timestamp", 'weather_data' AS f FROM weather_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
  UNION ALL
  SELECT DISTINCT deviceId, "timestamp", 'emergency_data' AS f FROM emergency_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL
)
SELECT deviceId, "timestamp",
       bool_or(f = 'vehicle_data') AS has_vehicle,
       bool_or(f = 'gps_data') AS has_gps,
       bool_or(f = 'traffic_data') AS has_traffic,
       bool_or(f = 'weather_data') AS has_weather,
       bool_or(f = 'emergency_data') AS has_emergency,
       CAST(count(DISTINCT f) AS INTEGER) AS n_feeds
FROM k
GROUP BY 1, 2
HAVING count(DISTINCT f) < 5
