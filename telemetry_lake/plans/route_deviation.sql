-- Per registered device: distance of its valid positions from the straight route.
WITH v AS (SELECT DISTINCT * FROM vehicle_data WHERE "timestamp" IS NOT NULL),
     p AS (SELECT v.deviceId,
                  CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS lat,
                  CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS lon,
                  r.origin_lat, r.origin_lon, r.dest_lat, r.dest_lon
           FROM v JOIN device_routes r ON v.deviceId = r.deviceId),
     k AS (SELECT *, cos(radians((origin_lat + dest_lat) / 2)) * (6371.0 * pi() / 180.0) AS sx,
                  6371.0 * pi() / 180.0 AS sy
           FROM p WHERE lat IS NOT NULL),
     x AS (SELECT deviceId, (lon - origin_lon) * sx AS px, (lat - origin_lat) * sy AS py,
                  (dest_lon - origin_lon) * sx AS dx, (dest_lat - origin_lat) * sy AS dy FROM k),
     t AS (SELECT *, CASE WHEN dx * dx + dy * dy > 0
                          THEN greatest(0.0, least(1.0, (px * dx + py * dy) / (dx * dx + dy * dy))) ELSE 0.0 END AS f
           FROM x),
     o AS (SELECT deviceId, sqrt((px - f * dx) * (px - f * dx) + (py - f * dy) * (py - f * dy)) AS off_km, f FROM t)
SELECT deviceId, count(*) AS n_positions, avg(off_km) AS mean_off_route_km, max(off_km) AS max_off_route_km,
       count(*) FILTER (WHERE off_km > 5.0) AS n_detour, max(f) AS max_progress
FROM o
GROUP BY deviceId
