-- The weather topic decoded by the landing rules, one row per message.
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m)
SELECT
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
FROM f WHERE topic = 'weather_data'
