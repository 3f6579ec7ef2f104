-- Trips (cut by over 600 s of silence) with two or more valid positions, per start and end cell of 0.1 degree.
WITH v AS (SELECT DISTINCT id, deviceId, "timestamp" AS ts,
                  CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2
             AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE')
             THEN [CAST(json_extract(location, '$[0]') AS DOUBLE), CAST(json_extract(location, '$[1]') AS DOUBLE)] END END AS p
           FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     g AS (SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY deviceId ORDER BY ts, id) <= INTERVAL 600 SECOND THEN 0 ELSE 1 END AS cut FROM v),
     t AS (SELECT *, sum(cut) OVER (PARTITION BY deviceId ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS trip FROM g),
     l AS (SELECT *, lag(p) OVER (PARTITION BY deviceId, trip ORDER BY ts, id) AS q FROM t WHERE p IS NOT NULL),
     s AS (SELECT deviceId, arg_min(p, struct_pack(ts := ts, id := id)) AS a, arg_max(p, struct_pack(ts := ts, id := id)) AS b,
                  (epoch_us(max(ts)) - epoch_us(min(ts))) / 6e7 AS minutes,
                  coalesce(sum(2 * 6371.0 * asin(least(1.0, sqrt(pow(sin(radians(p[1] - q[1]) / 2), 2)
                  + cos(radians(q[1])) * cos(radians(p[1])) * pow(sin(radians(p[2] - q[2]) / 2), 2))))) FILTER (WHERE q IS NOT NULL), 0) AS km
           FROM l GROUP BY deviceId, trip HAVING count(*) >= 2)
SELECT CAST(floor(a[1] * 10) AS INTEGER) AS start_lat, CAST(floor(a[2] * 10) AS INTEGER) AS start_lon,
       CAST(floor(b[1] * 10) AS INTEGER) AS end_lat, CAST(floor(b[2] * 10) AS INTEGER) AS end_lon,
       count(*) AS n_trips, count(DISTINCT deviceId) AS n_devices, median(minutes) AS median_minutes, avg(km) AS avg_km
FROM s GROUP BY 1, 2, 3, 4
