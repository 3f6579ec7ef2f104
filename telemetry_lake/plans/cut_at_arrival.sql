-- Each registered device's rows strictly before its first arriving row.
WITH v AS (SELECT DISTINCT * FROM vehicle_data WHERE "timestamp" IS NOT NULL),
     p AS (SELECT v.*, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS latitude, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS longitude,
                  r.origin_lat, r.origin_lon, r.dest_lat, r.dest_lon
           FROM v JOIN device_routes r ON v.deviceId = r.deviceId),
     h AS (SELECT *, coalesce(latitude IS NOT NULL
                      AND (latitude - dest_lat) * sign(dest_lat - origin_lat) >= 0
                      AND (longitude - dest_lon) * sign(dest_lon - origin_lon) >= 0, false) AS hit
           FROM p),
     o AS (SELECT *, max(CASE WHEN hit THEN 1 ELSE 0 END)
                     OVER (PARTITION BY deviceId ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached
           FROM h)
SELECT id, deviceId, "timestamp", location, speed, direction, make, model, year, fuelType
FROM o WHERE reached = 0
