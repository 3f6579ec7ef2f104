-- Per device, the valid-position row with the greatest (timestamp, id).
WITH v AS (SELECT id, deviceId, "timestamp", speed, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS latitude, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS longitude
           FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     r AS (SELECT *, row_number() OVER (PARTITION BY deviceId ORDER BY "timestamp" DESC, id DESC) AS rn
           FROM v WHERE latitude IS NOT NULL)
SELECT deviceId, id, "timestamp", latitude, longitude, speed
FROM r WHERE rn = 1
