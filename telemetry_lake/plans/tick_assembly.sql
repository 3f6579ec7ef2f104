-- Tick assembly (inner): the five deduplicated feeds joined on (deviceId, timestamp).
WITH v AS (SELECT DISTINCT * FROM vehicle_data),
     g AS (SELECT DISTINCT * FROM gps_data),
     tr AS (SELECT DISTINCT * FROM traffic_data),
     w AS (SELECT DISTINCT * FROM weather_data),
     e AS (SELECT DISTINCT * FROM emergency_data),
     vp AS (SELECT *, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS latitude, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS longitude FROM v)
SELECT vp.deviceId, vp."timestamp", vp.id AS vehicle_id, vp.latitude, vp.longitude, vp.speed, vp.direction,
       g.id AS gps_id, g.speed AS gps_speed, g.vehicleType,
       tr.id AS traffic_id, tr.cameraId,
       w.id AS weather_id, w.temperature, w.weatherCondition, w.precipitation, w.windSpeed, w.humidity, w.airQualityIndex,
       e.id AS emergency_id, e.incidentId, e.type, e.status
FROM vp
JOIN g ON g.deviceId = vp.deviceId AND g."timestamp" = vp."timestamp"
JOIN tr ON tr.deviceId = vp.deviceId AND tr."timestamp" = vp."timestamp"
JOIN w ON w.deviceId = vp.deviceId AND w."timestamp" = vp."timestamp"
JOIN e ON e.deviceId = vp.deviceId AND e."timestamp" = vp."timestamp"
