-- Per incident the three nearest other vehicles, each at its latest position within 600 s before the first active report.
WITH e AS (SELECT DISTINCT id, deviceId, incidentId, "timestamp" AS ts,
                  CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2
             AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE')
             THEN [CAST(json_extract(location, '$[0]') AS DOUBLE), CAST(json_extract(location, '$[1]') AS DOUBLE)] END END AS p
           FROM emergency_data WHERE incidentId IS NOT NULL AND "timestamp" IS NOT NULL AND status = 'Active' AND type <> 'None'),
     i AS (SELECT * FROM e WHERE p IS NOT NULL QUALIFY row_number() OVER (PARTITION BY incidentId ORDER BY ts, id) = 1),
     v AS (SELECT DISTINCT id, deviceId, "timestamp" AS ts,
                  CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2
             AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE')
             THEN [CAST(json_extract(location, '$[0]') AS DOUBLE), CAST(json_extract(location, '$[1]') AS DOUBLE)] END END AS p
           FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     c AS (SELECT i.incidentId, v.deviceId, v.ts AS position_time, i.p AS a, v.p AS b
           FROM i JOIN v ON v.ts BETWEEN i.ts - INTERVAL 600 SECOND AND i.ts AND v.p IS NOT NULL AND v.deviceId IS DISTINCT FROM i.deviceId
           QUALIFY row_number() OVER (PARTITION BY i.incidentId, v.deviceId ORDER BY v.ts DESC, v.id DESC) = 1),
     d AS (SELECT incidentId, deviceId, position_time,
                  2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(b[1] - a[1]) / 2), 2)
                  + cos(radians(a[1])) * cos(radians(b[1])) * pow(sin(radians(b[2] - a[2]) / 2), 2)))) AS distance_km FROM c),
     r AS (SELECT *, row_number() OVER (PARTITION BY incidentId ORDER BY distance_km, deviceId) AS rank FROM d)
SELECT i.incidentId, i.ts AS reported_at, CAST(r.rank AS INTEGER) AS rank, r.deviceId, r.position_time, r.distance_km
FROM i LEFT JOIN r ON i.incidentId = r.incidentId AND r.rank <= 3
