-- Active real incident reports per UTC day, registered vehicle type and incident type.
WITH e AS (SELECT DISTINCT * FROM emergency_data
           WHERE status = 'Active' AND type IS NOT NULL AND type <> 'None' AND "timestamp" IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(e."timestamp") / 86400000000) * 86400) AS window_start, r.vehicleType, e.type,
       count(*) AS n_reports, count(DISTINCT e.incidentId) AS n_incidents, count(DISTINCT e.deviceId) AS n_devices
FROM e LEFT JOIN device_routes r ON e.deviceId = r.deviceId
GROUP BY 1, 2, 3
