-- Per topic and top-level JSON key: messages carrying it, and whether it is declared.
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m),
     k AS (SELECT topic, unnest(list_distinct(json_keys(j))) AS json_key FROM f WHERE j IS NOT NULL)
SELECT topic, json_key, count(*) AS n_messages, CASE topic WHEN 'vehicle_data' THEN json_key IN ('id', 'deviceId', 'timestamp', 'location', 'speed', 'direction', 'make', 'model', 'year', 'fuelType') WHEN 'gps_data' THEN json_key IN ('id', 'deviceId', 'timestamp', 'speed', 'direction', 'vehicleType') WHEN 'traffic_data' THEN json_key IN ('id', 'deviceId', 'cameraId', 'location', 'timestamp', 'snapshot') WHEN 'weather_data' THEN json_key IN ('id', 'deviceId', 'location', 'timestamp', 'temperature', 'weatherCondition', 'precipitation', 'windSpeed', 'humidity', 'airQualityIndex') WHEN 'emergency_data' THEN json_key IN ('id', 'deviceId', 'incidentId', 'type', 'timestamp', 'location', 'status', 'description') ELSE false END AS declared
FROM k
GROUP BY topic, json_key
