-- Valid-position vehicle rows of registered devices, flagged when at or past the destination.
WITH v AS (SELECT id, deviceId, "timestamp", CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS latitude, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS longitude FROM vehicle_data)
SELECT v.id, v.deviceId, v."timestamp", v.latitude, v.longitude,
       (v.latitude - r.dest_lat) * sign(r.dest_lat - r.origin_lat) >= 0
       AND (v.longitude - r.dest_lon) * sign(r.dest_lon - r.origin_lon) >= 0 AS arrived
FROM v JOIN device_routes r ON v.deviceId = r.deviceId
WHERE v.latitude IS NOT NULL
