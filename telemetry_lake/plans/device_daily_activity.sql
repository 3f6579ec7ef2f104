-- Per device and UTC date: ticks, time span, distance of legs ending that day.
WITH v AS (SELECT DISTINCT * FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     p AS (SELECT deviceId, "timestamp", id, speed, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS lat, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS lon,
                  (DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER)) AS d FROM v),
     q AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
           FROM p WHERE lat IS NOT NULL WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id)),
     legs AS (SELECT deviceId, d, 2 * 6371.0 * asin(sqrt(least(pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2), 1.0))) AS km FROM q WHERE plat IS NOT NULL),
     dist AS (SELECT deviceId, d, sum(km) AS km FROM legs GROUP BY deviceId, d)
SELECT p.deviceId, p.d AS activity_date, count(*) AS n_ticks, min(p."timestamp") AS first_ts, max(p."timestamp") AS last_ts,
       coalesce(any_value(dist.km), 0.0) AS distance_km
FROM p LEFT JOIN dist ON p.deviceId = dist.deviceId AND p.d = dist.d
GROUP BY p.deviceId, p.d
