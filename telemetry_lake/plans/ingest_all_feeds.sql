-- Per feed topic with messages: rows landed and rows whose every column is NULL.
WITH m0 AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f0 AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m0),
m1 AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f1 AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m1),
m2 AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f2 AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m2),
m3 AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f3 AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m3),
m4 AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f4 AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m4),
     l0 AS (SELECT
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       CASE json_type(j, '$."location"') WHEN 'VARCHAR' THEN j ->> '$."location"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."location"') AS VARCHAR) END AS location,
       CASE WHEN json_type(j, '$."speed"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."speed"') AS DOUBLE) END AS speed,
       CASE json_type(j, '$."direction"') WHEN 'VARCHAR' THEN j ->> '$."direction"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."direction"') AS VARCHAR) END AS direction,
       CASE json_type(j, '$."make"') WHEN 'VARCHAR' THEN j ->> '$."make"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."make"') AS VARCHAR) END AS make,
       CASE json_type(j, '$."model"') WHEN 'VARCHAR' THEN j ->> '$."model"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."model"') AS VARCHAR) END AS model,
       CASE WHEN json_type(j, '$."year"') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$."year"') AS INTEGER) END AS year,
       CASE json_type(j, '$."fuelType"') WHEN 'VARCHAR' THEN j ->> '$."fuelType"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."fuelType"') AS VARCHAR) END AS fuelType
FROM f0 WHERE topic = 'vehicle_data'),
     l1 AS (SELECT
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       CASE WHEN json_type(j, '$."speed"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."speed"') AS DOUBLE) END AS speed,
       CASE json_type(j, '$."direction"') WHEN 'VARCHAR' THEN j ->> '$."direction"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."direction"') AS VARCHAR) END AS direction,
       CASE json_type(j, '$."vehicleType"') WHEN 'VARCHAR' THEN j ->> '$."vehicleType"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."vehicleType"') AS VARCHAR) END AS vehicleType
FROM f1 WHERE topic = 'gps_data'),
     l2 AS (SELECT
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE json_type(j, '$."cameraId"') WHEN 'VARCHAR' THEN j ->> '$."cameraId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."cameraId"') AS VARCHAR) END AS cameraId,
       CASE json_type(j, '$."location"') WHEN 'VARCHAR' THEN j ->> '$."location"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."location"') AS VARCHAR) END AS location,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       CASE json_type(j, '$."snapshot"') WHEN 'VARCHAR' THEN j ->> '$."snapshot"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."snapshot"') AS VARCHAR) END AS snapshot
FROM f2 WHERE topic = 'traffic_data'),
     l3 AS (SELECT
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE json_type(j, '$."location"') WHEN 'VARCHAR' THEN j ->> '$."location"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."location"') AS VARCHAR) END AS location,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       coalesce(CASE WHEN json_type(j, '$."temperature"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."temperature"') AS DOUBLE) END, CASE WHEN json_type(j, '$."temperation"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."temperation"') AS DOUBLE) END) AS temperature,
       CASE json_type(j, '$."weatherCondition"') WHEN 'VARCHAR' THEN j ->> '$."weatherCondition"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."weatherCondition"') AS VARCHAR) END AS weatherCondition,
       CASE WHEN json_type(j, '$."precipitation"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."precipitation"') AS DOUBLE) END AS precipitation,
       CASE WHEN json_type(j, '$."windSpeed"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."windSpeed"') AS DOUBLE) END AS windSpeed,
       CASE WHEN json_type(j, '$."humidity"') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$."humidity"') AS INTEGER) END AS humidity,
       CASE WHEN json_type(j, '$."airQualityIndex"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."airQualityIndex"') AS DOUBLE) END AS airQualityIndex
FROM f3 WHERE topic = 'weather_data'),
     l4 AS (SELECT
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE json_type(j, '$."incidentId"') WHEN 'VARCHAR' THEN j ->> '$."incidentId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."incidentId"') AS VARCHAR) END AS incidentId,
       CASE json_type(j, '$."type"') WHEN 'VARCHAR' THEN j ->> '$."type"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."type"') AS VARCHAR) END AS type,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       CASE json_type(j, '$."location"') WHEN 'VARCHAR' THEN j ->> '$."location"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."location"') AS VARCHAR) END AS location,
       CASE json_type(j, '$."status"') WHEN 'VARCHAR' THEN j ->> '$."status"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."status"') AS VARCHAR) END AS status,
       CASE json_type(j, '$."description"') WHEN 'VARCHAR' THEN j ->> '$."description"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."description"') AS VARCHAR) END AS description
FROM f4 WHERE topic = 'emergency_data'),
     rep AS (
SELECT 'vehicle_data' AS topic, count(*) AS n_landed, count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND timestamp IS NULL AND location IS NULL AND speed IS NULL AND direction IS NULL AND make IS NULL AND model IS NULL AND year IS NULL AND fuelType IS NULL) AS n_all_null FROM l0
UNION ALL
SELECT 'gps_data' AS topic, count(*) AS n_landed, count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND timestamp IS NULL AND speed IS NULL AND direction IS NULL AND vehicleType IS NULL) AS n_all_null FROM l1
UNION ALL
SELECT 'traffic_data' AS topic, count(*) AS n_landed, count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND cameraId IS NULL AND location IS NULL AND timestamp IS NULL AND snapshot IS NULL) AS n_all_null FROM l2
UNION ALL
SELECT 'weather_data' AS topic, count(*) AS n_landed, count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND location IS NULL AND timestamp IS NULL AND temperature IS NULL AND weatherCondition IS NULL AND precipitation IS NULL AND windSpeed IS NULL AND humidity IS NULL AND airQualityIndex IS NULL) AS n_all_null FROM l3
UNION ALL
SELECT 'emergency_data' AS topic, count(*) AS n_landed, count(*) FILTER (WHERE id IS NULL AND deviceId IS NULL AND incidentId IS NULL AND type IS NULL AND timestamp IS NULL AND location IS NULL AND status IS NULL AND description IS NULL) AS n_all_null FROM l4)
SELECT * FROM rep WHERE n_landed > 0
