-- Weather and traffic topics decoded with the original declared types.
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m)
SELECT topic,
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       CAST(NULL AS INTEGER) AS cameraId,
       CASE WHEN json_type(j, '$."temperature"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."temperature"') AS DOUBLE) END AS temperature,
       CASE WHEN json_type(j, '$."humidity"') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$."humidity"') AS INTEGER) END AS humidity
FROM f WHERE topic = 'weather_data'
UNION ALL
SELECT topic,
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       CASE WHEN json_type(j, '$."cameraId"') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$."cameraId"') AS INTEGER) END AS cameraId,
       CAST(NULL AS DOUBLE) AS temperature,
       CAST(NULL AS INTEGER) AS humidity
FROM f WHERE topic = 'traffic_data'
