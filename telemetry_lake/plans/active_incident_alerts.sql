-- Active real incident reports, once per id, with position and registered vehicle type.
WITH e AS (SELECT DISTINCT * FROM emergency_data WHERE status = 'Active' AND type IS NOT NULL AND type <> 'None')
SELECT e.id, e.incidentId, e.deviceId, e."timestamp", e.type, CASE WHEN json_valid(e.location) THEN CASE WHEN json_type(e.location) = 'ARRAY' AND json_array_length(e.location) = 2 AND json_type(e.location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(e.location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(e.location, '$[0]') AS DOUBLE) END END AS latitude,
       CASE WHEN json_valid(e.location) THEN CASE WHEN json_type(e.location) = 'ARRAY' AND json_array_length(e.location) = 2 AND json_type(e.location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(e.location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(e.location, '$[1]') AS DOUBLE) END END AS longitude, r.vehicleType
FROM e LEFT JOIN device_routes r ON e.deviceId = r.deviceId
