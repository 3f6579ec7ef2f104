-- Complete ticks of the five deduplicated feeds (streamed form, fewer columns).
WITH v AS (SELECT DISTINCT * FROM vehicle_data),
     g AS (SELECT DISTINCT * FROM gps_data),
     tr AS (SELECT DISTINCT * FROM traffic_data),
     w AS (SELECT DISTINCT * FROM weather_data),
     e AS (SELECT DISTINCT * FROM emergency_data)
SELECT v.deviceId, v."timestamp", v.id AS vehicle_id, g.id AS gps_id, tr.id AS traffic_id, w.id AS weather_id,
       e.id AS emergency_id, v.speed, w.weatherCondition, e.type, e.status
FROM v
JOIN g ON g.deviceId = v.deviceId AND g."timestamp" = v."timestamp"
JOIN tr ON tr.deviceId = v.deviceId AND tr."timestamp" = v."timestamp"
JOIN w ON w.deviceId = v.deviceId AND w."timestamp" = v."timestamp"
JOIN e ON e.deviceId = v.deviceId AND e."timestamp" = v."timestamp"
