-- Active incident reports by type and weather condition at the same tick.
WITH e AS (SELECT DISTINCT * FROM emergency_data),
     w AS (SELECT DISTINCT * FROM weather_data),
     c AS (SELECT e.type, w.weatherCondition, count(*) AS n_reports, count(DISTINCT e.incidentId) AS n_incidents
           FROM e JOIN w ON e.deviceId = w.deviceId AND e."timestamp" = w."timestamp"
           WHERE e.status = 'Active' AND e.type IS NOT NULL AND e.type <> 'None'
           GROUP BY 1, 2)
SELECT type, weatherCondition, n_reports, n_incidents,
       n_reports / sum(n_reports) OVER (PARTITION BY type) AS share
FROM c
