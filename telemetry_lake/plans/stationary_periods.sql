-- Stops: groups of a device's valid-position records that start at its first record
-- and at every record more than 50 m from the previous one, lasting over 600 s.
WITH v AS (SELECT DISTINCT id, deviceId, "timestamp", location FROM vehicle_data
           WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     p AS (SELECT id, deviceId, "timestamp",
                  CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS lat,
                  CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS lon
           FROM v),
     l AS (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
           FROM p WHERE lat IS NOT NULL WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id)),
     s AS (SELECT *, CASE WHEN plat IS NULL OR 2 * 6371.0 * asin(sqrt(least(pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2), 1.0))) > 0.05 THEN 1 ELSE 0 END AS st FROM l),
     g AS (SELECT *, sum(st) OVER (PARTITION BY deviceId ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM s),
     r AS (SELECT deviceId, grp, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS n_records,
                  arg_min(lat, ("timestamp", id)) AS latitude, arg_min(lon, ("timestamp", id)) AS longitude
           FROM g GROUP BY deviceId, grp)
SELECT deviceId, start_ts, end_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS duration_s, n_records, latitude, longitude
FROM r
WHERE (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 > 600
