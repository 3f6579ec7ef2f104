-- Per one-degree cell and UTC date: air-quality readings.
WITH w AS (SELECT DISTINCT * FROM weather_data WHERE "timestamp" IS NOT NULL AND airQualityIndex IS NOT NULL),
     p AS (SELECT "timestamp", airQualityIndex, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[0]') AS DOUBLE) END END AS lat, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2 AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(location, '$[1]') AS DOUBLE) END END AS lon FROM w)
SELECT CAST(floor(lat) AS INTEGER) AS cell_lat, CAST(floor(lon) AS INTEGER) AS cell_lon,
       (DATE '1970-01-01' + CAST(floor(epoch_us("timestamp") / 86400000000) AS INTEGER)) AS reading_date,
       count(*) AS n_readings, avg(airQualityIndex) AS avg_aqi, max(airQualityIndex) AS max_aqi,
       count(*) FILTER (WHERE airQualityIndex > 300) AS n_over_300
FROM p WHERE lat IS NOT NULL
GROUP BY 1, 2, 3
