-- Per camera: sightings, devices, first and last sighting, snapshots.
WITH t AS (SELECT DISTINCT * FROM traffic_data WHERE cameraId IS NOT NULL)
SELECT cameraId, count(*) AS n_sightings, count(DISTINCT deviceId) AS n_devices,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen, count(snapshot) AS n_snapshots
FROM t
GROUP BY cameraId
