-- Weather-conditions summary: ticks of the deduplicated vehicle, weather and
-- emergency feeds joined on (deviceId, timestamp), grouped by condition as landed.
WITH v AS (SELECT DISTINCT * FROM vehicle_data),
     w AS (SELECT DISTINCT * FROM weather_data),
     e AS (SELECT DISTINCT * FROM emergency_data),
     t AS (SELECT v.deviceId, v.speed, w.weatherCondition, e.type, e.status
           FROM v JOIN w ON v.deviceId = w.deviceId AND v."timestamp" = w."timestamp"
                  JOIN e ON v.deviceId = e.deviceId AND v."timestamp" = e."timestamp")
SELECT weatherCondition,
       count(*) AS n_ticks,
       count(DISTINCT deviceId) AS n_devices,
       count(*) FILTER (WHERE status = 'Active' AND type IS NOT NULL AND type <> 'None') AS n_active,
       avg(speed) AS avg_speed
FROM t
GROUP BY weatherCondition
