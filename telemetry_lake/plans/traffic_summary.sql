-- Per UTC day and camera: sightings of traffic records joined to vehicle records.
WITH t AS (SELECT DISTINCT * FROM traffic_data),
     v AS (SELECT DISTINCT * FROM vehicle_data)
SELECT to_timestamp(floor(epoch_us(t."timestamp") / 86400000000) * 86400) AS window_start, t.cameraId,
       count(*) AS n_sightings, count(DISTINCT t.deviceId) AS n_devices, avg(v.speed) AS avg_speed
FROM t JOIN v ON t.deviceId = v.deviceId AND t."timestamp" = v."timestamp"
WHERE t.cameraId IS NOT NULL
GROUP BY 1, 2
