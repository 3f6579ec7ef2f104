-- Per 0.1-degree cell and UTC date: vehicle records, devices and mean speed.
WITH v AS (SELECT DISTINCT * FROM vehicle_data WHERE "timestamp" IS NOT NULL),
     p AS (SELECT deviceId, speed, "timestamp", CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS lat, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS lon FROM v)
SELECT CAST(floor(lat * 10) AS INTEGER) AS cell_lat, CAST(floor(lon * 10) AS INTEGER) AS cell_lon,
       (DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER)) AS activity_date,
       count(*) AS n_ticks, count(DISTINCT deviceId) AS n_devices, avg(speed) AS avg_speed
FROM p WHERE lat IS NOT NULL
GROUP BY 1, 2, 3
