-- Per device and UTC hour: rows of each feed, means and distinct incidents, with the registered vehicle.
WITH r AS (SELECT DISTINCT 'n_vehicle' AS f, id, deviceId, "timestamp" AS ts, speed AS speed, NULL AS temperature, NULL AS aqi, NULL AS incident FROM vehicle_data
           UNION ALL SELECT DISTINCT 'n_gps' AS f, id, deviceId, "timestamp" AS ts, NULL AS speed, NULL AS temperature, NULL AS aqi, NULL AS incident FROM gps_data
           UNION ALL SELECT DISTINCT 'n_traffic' AS f, id, deviceId, "timestamp" AS ts, NULL AS speed, NULL AS temperature, NULL AS aqi, NULL AS incident FROM traffic_data
           UNION ALL SELECT DISTINCT 'n_weather' AS f, id, deviceId, "timestamp" AS ts, NULL AS speed, temperature AS temperature, airQualityIndex AS aqi, NULL AS incident FROM weather_data
           UNION ALL SELECT DISTINCT 'n_emergency' AS f, id, deviceId, "timestamp" AS ts, NULL AS speed, NULL AS temperature, NULL AS aqi, CASE WHEN type <> 'None' THEN incidentId END AS incident FROM emergency_data),
     h AS (SELECT deviceId, timezone('UTC', date_trunc('hour', timezone('UTC', ts))) AS hour_start, * EXCLUDE (deviceId) FROM r WHERE deviceId IS NOT NULL AND ts IS NOT NULL)
SELECT h.deviceId, hour_start, any_value(d.make) AS make, any_value(d.vehicleType) AS vehicleType,
       count(*) FILTER (WHERE f = 'n_vehicle') AS n_vehicle,
       count(*) FILTER (WHERE f = 'n_gps') AS n_gps,
       count(*) FILTER (WHERE f = 'n_traffic') AS n_traffic,
       count(*) FILTER (WHERE f = 'n_weather') AS n_weather,
       count(*) FILTER (WHERE f = 'n_emergency') AS n_emergency,
       avg(speed) AS avg_speed, avg(temperature) AS avg_temperature, avg(aqi) AS avg_aqi, count(DISTINCT incident) AS n_incidents
FROM h LEFT JOIN device_routes d ON h.deviceId = d.deviceId
GROUP BY h.deviceId, hour_start
