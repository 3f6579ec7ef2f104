-- Per device: reported speed against the speed implied by consecutive records.
WITH v AS (SELECT DISTINCT id, deviceId, "timestamp", location, speed FROM vehicle_data
           WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     p AS (SELECT id, deviceId, "timestamp", speed, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS lat, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS lon FROM v),
     l AS (SELECT *, lag("timestamp") OVER w AS pts, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
           FROM p WINDOW w AS (PARTITION BY deviceId ORDER BY "timestamp", id)),
     d AS (SELECT *, (epoch_us("timestamp") - epoch_us(pts)) / 1e6 AS elapsed_s,
                  lat IS NOT NULL AND plat IS NOT NULL AS both_valid,
                  CASE WHEN lat IS NOT NULL AND plat IS NOT NULL THEN 2 * 6371.0 * asin(sqrt(least(pow(sin(radians(lat - plat) / 2), 2) + cos(radians(plat)) * cos(radians(lat)) * pow(sin(radians(lon - plon) / 2), 2), 1.0))) END AS distance_km
           FROM l),
     s AS (SELECT id, deviceId, "timestamp", speed, elapsed_s,
                  CASE WHEN both_valid THEN lat - plat END AS dlat,
                  CASE WHEN both_valid THEN lon - plon END AS dlon,
                  distance_km,
                  CASE WHEN elapsed_s <> 0 THEN distance_km / (elapsed_s / 3600) END AS implied_kmh,
                  CASE WHEN both_valid AND distance_km <> 0 THEN ((degrees(atan2(sin(radians(lon - plon)) * cos(radians(lat)), cos(radians(plat)) * sin(radians(lat)) - sin(radians(plat)) * cos(radians(lat)) * cos(radians(lon - plon)))) + 360) % 360) END AS heading_deg
           FROM d)
SELECT deviceId, count(*) AS n_steps, avg(implied_kmh) AS mean_implied_kmh, avg(speed) AS mean_reported_kmh,
       avg(abs(speed - implied_kmh)) AS mean_abs_diff, max(abs(speed - implied_kmh)) AS max_abs_diff
FROM s
WHERE implied_kmh IS NOT NULL AND speed IS NOT NULL
GROUP BY deviceId
