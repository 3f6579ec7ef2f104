-- The emergency topic decoded by the landing rules, one row per message.
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m)
SELECT
       CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
       CASE json_type(j, '$."deviceId"') WHEN 'VARCHAR' THEN j ->> '$."deviceId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."deviceId"') AS VARCHAR) END AS deviceId,
       CASE json_type(j, '$."incidentId"') WHEN 'VARCHAR' THEN j ->> '$."incidentId"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."incidentId"') AS VARCHAR) END AS incidentId,
       CASE json_type(j, '$."type"') WHEN 'VARCHAR' THEN j ->> '$."type"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."type"') AS VARCHAR) END AS type,
       CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS timestamp,
       CASE json_type(j, '$."location"') WHEN 'VARCHAR' THEN j ->> '$."location"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."location"') AS VARCHAR) END AS location,
       CASE json_type(j, '$."status"') WHEN 'VARCHAR' THEN j ->> '$."status"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."status"') AS VARCHAR) END AS status,
       CASE json_type(j, '$."description"') WHEN 'VARCHAR' THEN j ->> '$."description"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."description"') AS VARCHAR) END AS description
FROM f WHERE topic = 'emergency_data'
