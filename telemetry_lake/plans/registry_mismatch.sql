-- Reported vehicle attributes that disagree with the device registry.
WITH v AS (SELECT DISTINCT * FROM vehicle_data),
     j AS (SELECT v.deviceId, v.make, v.model, v.year, v.fuelType,
                  r.make AS rmake, r.model AS rmodel, r.year AS ryear, r.fuelType AS rfuel
           FROM v JOIN device_routes r ON v.deviceId = r.deviceId),
     l AS (SELECT deviceId, 'make' AS field, make AS reported, rmake AS registered FROM j
           UNION ALL SELECT deviceId, 'model', model, rmodel FROM j
           UNION ALL SELECT deviceId, 'year', CAST(year AS VARCHAR), CAST(ryear AS VARCHAR) FROM j
           UNION ALL SELECT deviceId, 'fuelType', fuelType, rfuel FROM j)
SELECT deviceId, field, reported, registered, count(*) AS n_rows
FROM l
WHERE reported IS NOT NULL AND registered IS NOT NULL AND reported <> registered
GROUP BY 1, 2, 3, 4
