-- Per topic and field: present, missing and mistyped counts against the declared schemas.
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m),
     k AS (SELECT topic, j, unnest(list_distinct(json_keys(j))) AS field FROM f WHERE j IS NOT NULL AND topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')),
     a AS (
       SELECT 'vehicle_data' AS topic, 'id' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'deviceId' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'timestamp' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL' AND (CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'location' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'speed' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."speed"') IS NOT NULL AND json_type(j, '$."speed"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."speed"') IS NOT NULL AND json_type(j, '$."speed"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."speed"') IS NOT NULL AND json_type(j, '$."speed"') <> 'NULL' AND (CASE WHEN json_type(j, '$."speed"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."speed"') AS DOUBLE) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'direction' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."direction"') IS NOT NULL AND json_type(j, '$."direction"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."direction"') IS NOT NULL AND json_type(j, '$."direction"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'make' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."make"') IS NOT NULL AND json_type(j, '$."make"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."make"') IS NOT NULL AND json_type(j, '$."make"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'model' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."model"') IS NOT NULL AND json_type(j, '$."model"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."model"') IS NOT NULL AND json_type(j, '$."model"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'year' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."year"') IS NOT NULL AND json_type(j, '$."year"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."year"') IS NOT NULL AND json_type(j, '$."year"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."year"') IS NOT NULL AND json_type(j, '$."year"') <> 'NULL' AND (CASE WHEN json_type(j, '$."year"') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$."year"') AS INTEGER) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data' AS topic, 'fuelType' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."fuelType"') IS NOT NULL AND json_type(j, '$."fuelType"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."fuelType"') IS NOT NULL AND json_type(j, '$."fuelType"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'vehicle_data', '*', true, count(*) FILTER (WHERE j IS NOT NULL), count(*) FILTER (WHERE j IS NULL), 0 FROM f WHERE topic = 'vehicle_data'
     UNION ALL
       SELECT 'gps_data' AS topic, 'id' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'gps_data'
     UNION ALL
       SELECT 'gps_data' AS topic, 'deviceId' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'gps_data'
     UNION ALL
       SELECT 'gps_data' AS topic, 'timestamp' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL' AND (CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'gps_data'
     UNION ALL
       SELECT 'gps_data' AS topic, 'speed' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."speed"') IS NOT NULL AND json_type(j, '$."speed"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."speed"') IS NOT NULL AND json_type(j, '$."speed"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."speed"') IS NOT NULL AND json_type(j, '$."speed"') <> 'NULL' AND (CASE WHEN json_type(j, '$."speed"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."speed"') AS DOUBLE) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'gps_data'
     UNION ALL
       SELECT 'gps_data' AS topic, 'direction' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."direction"') IS NOT NULL AND json_type(j, '$."direction"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."direction"') IS NOT NULL AND json_type(j, '$."direction"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'gps_data'
     UNION ALL
       SELECT 'gps_data' AS topic, 'vehicleType' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."vehicleType"') IS NOT NULL AND json_type(j, '$."vehicleType"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."vehicleType"') IS NOT NULL AND json_type(j, '$."vehicleType"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'gps_data'
     UNION ALL
       SELECT 'gps_data', '*', true, count(*) FILTER (WHERE j IS NOT NULL), count(*) FILTER (WHERE j IS NULL), 0 FROM f WHERE topic = 'gps_data'
     UNION ALL
       SELECT 'traffic_data' AS topic, 'id' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'traffic_data'
     UNION ALL
       SELECT 'traffic_data' AS topic, 'deviceId' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'traffic_data'
     UNION ALL
       SELECT 'traffic_data' AS topic, 'cameraId' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."cameraId"') IS NOT NULL AND json_type(j, '$."cameraId"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."cameraId"') IS NOT NULL AND json_type(j, '$."cameraId"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."cameraId"') IS NOT NULL AND json_type(j, '$."cameraId"') <> 'NULL' AND (CASE WHEN json_type(j, '$."cameraId"') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$."cameraId"') AS INTEGER) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'traffic_data'
     UNION ALL
       SELECT 'traffic_data' AS topic, 'location' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'traffic_data'
     UNION ALL
       SELECT 'traffic_data' AS topic, 'timestamp' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL' AND (CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'traffic_data'
     UNION ALL
       SELECT 'traffic_data' AS topic, 'snapshot' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."snapshot"') IS NOT NULL AND json_type(j, '$."snapshot"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."snapshot"') IS NOT NULL AND json_type(j, '$."snapshot"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'traffic_data'
     UNION ALL
       SELECT 'traffic_data', '*', true, count(*) FILTER (WHERE j IS NOT NULL), count(*) FILTER (WHERE j IS NULL), 0 FROM f WHERE topic = 'traffic_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'id' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'deviceId' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'location' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'timestamp' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL' AND (CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'temperature' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."temperature"') IS NOT NULL AND json_type(j, '$."temperature"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."temperature"') IS NOT NULL AND json_type(j, '$."temperature"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."temperature"') IS NOT NULL AND json_type(j, '$."temperature"') <> 'NULL' AND (CASE WHEN json_type(j, '$."temperature"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."temperature"') AS DOUBLE) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'weatherCondition' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."weatherCondition"') IS NOT NULL AND json_type(j, '$."weatherCondition"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."weatherCondition"') IS NOT NULL AND json_type(j, '$."weatherCondition"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'precipitation' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."precipitation"') IS NOT NULL AND json_type(j, '$."precipitation"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."precipitation"') IS NOT NULL AND json_type(j, '$."precipitation"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."precipitation"') IS NOT NULL AND json_type(j, '$."precipitation"') <> 'NULL' AND (CASE WHEN json_type(j, '$."precipitation"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."precipitation"') AS DOUBLE) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'windSpeed' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."windSpeed"') IS NOT NULL AND json_type(j, '$."windSpeed"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."windSpeed"') IS NOT NULL AND json_type(j, '$."windSpeed"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."windSpeed"') IS NOT NULL AND json_type(j, '$."windSpeed"') <> 'NULL' AND (CASE WHEN json_type(j, '$."windSpeed"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."windSpeed"') AS DOUBLE) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'humidity' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."humidity"') IS NOT NULL AND json_type(j, '$."humidity"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."humidity"') IS NOT NULL AND json_type(j, '$."humidity"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."humidity"') IS NOT NULL AND json_type(j, '$."humidity"') <> 'NULL' AND (CASE WHEN json_type(j, '$."humidity"') IN ('BIGINT','UBIGINT') THEN TRY_CAST(json_extract(j, '$."humidity"') AS INTEGER) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data' AS topic, 'airQualityIndex' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."airQualityIndex"') IS NOT NULL AND json_type(j, '$."airQualityIndex"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."airQualityIndex"') IS NOT NULL AND json_type(j, '$."airQualityIndex"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."airQualityIndex"') IS NOT NULL AND json_type(j, '$."airQualityIndex"') <> 'NULL' AND (CASE WHEN json_type(j, '$."airQualityIndex"') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') THEN CAST(json_extract(j, '$."airQualityIndex"') AS DOUBLE) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'weather_data', '*', true, count(*) FILTER (WHERE j IS NOT NULL), count(*) FILTER (WHERE j IS NULL), 0 FROM f WHERE topic = 'weather_data'
     UNION ALL
       SELECT 'emergency_data' AS topic, 'id' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."id"') IS NOT NULL AND json_type(j, '$."id"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT 'emergency_data' AS topic, 'deviceId' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."deviceId"') IS NOT NULL AND json_type(j, '$."deviceId"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT 'emergency_data' AS topic, 'incidentId' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."incidentId"') IS NOT NULL AND json_type(j, '$."incidentId"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."incidentId"') IS NOT NULL AND json_type(j, '$."incidentId"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT 'emergency_data' AS topic, 'type' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."type"') IS NOT NULL AND json_type(j, '$."type"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."type"') IS NOT NULL AND json_type(j, '$."type"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT 'emergency_data' AS topic, 'timestamp' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL', false)) AS n_missing, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."timestamp"') IS NOT NULL AND json_type(j, '$."timestamp"') <> 'NULL' AND (CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END) IS NULL) AS n_mistyped FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT 'emergency_data' AS topic, 'location' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."location"') IS NOT NULL AND json_type(j, '$."location"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT 'emergency_data' AS topic, 'status' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."status"') IS NOT NULL AND json_type(j, '$."status"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."status"') IS NOT NULL AND json_type(j, '$."status"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT 'emergency_data' AS topic, 'description' AS field, true AS declared, count(*) FILTER (WHERE j IS NOT NULL AND json_type(j, '$."description"') IS NOT NULL AND json_type(j, '$."description"') <> 'NULL') AS n_present, count(*) FILTER (WHERE j IS NOT NULL AND NOT coalesce(json_type(j, '$."description"') IS NOT NULL AND json_type(j, '$."description"') <> 'NULL', false)) AS n_missing, 0 AS n_mistyped FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT 'emergency_data', '*', true, count(*) FILTER (WHERE j IS NOT NULL), count(*) FILTER (WHERE j IS NULL), 0 FROM f WHERE topic = 'emergency_data'
     UNION ALL
       SELECT topic, field, false, count(*) FILTER (WHERE json_type(j, '$."' || field || '"') <> 'NULL'), 0, 0
       FROM k WHERE CASE topic WHEN 'vehicle_data' THEN field NOT IN ('id', 'deviceId', 'timestamp', 'location', 'speed', 'direction', 'make', 'model', 'year', 'fuelType') WHEN 'gps_data' THEN field NOT IN ('id', 'deviceId', 'timestamp', 'speed', 'direction', 'vehicleType') WHEN 'traffic_data' THEN field NOT IN ('id', 'deviceId', 'cameraId', 'location', 'timestamp', 'snapshot') WHEN 'weather_data' THEN field NOT IN ('id', 'deviceId', 'location', 'timestamp', 'temperature', 'weatherCondition', 'precipitation', 'windSpeed', 'humidity', 'airQualityIndex') WHEN 'emergency_data' THEN field NOT IN ('id', 'deviceId', 'incidentId', 'type', 'timestamp', 'location', 'status', 'description') END GROUP BY topic, field)
SELECT topic, field, declared, CAST(n_present AS BIGINT) AS n_present, CAST(n_missing AS BIGINT) AS n_missing,
       CAST(n_mistyped AS BIGINT) AS n_mistyped
FROM a
