-- The gps topic decoded by the landing rules, one row per message.
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m)
SELECT
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       CASE WHEN json_type(j, '$."speed"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."speed"') AS DOUBLE) END AS speed,
       CASE json_type(j, '$."direction"') WHEN 'VARCHAR' THEN j ->> '$."direction"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."direction"') AS VARCHAR) END AS direction,
       CASE json_type(j, '$."vehicleType"') WHEN 'VARCHAR' THEN j ->> '$."vehicleType"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."vehicleType"') AS VARCHAR) END AS vehicleType
FROM f WHERE topic = 'gps_data'
