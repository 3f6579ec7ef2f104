-- Per table and UTC date: landed records, records that the messages add (the first delivery of each new id), and both.
WITH m AS (SELECT topic, "partition", "offset", "timestamp" AS sent, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages
           WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')),
     o AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m),
     r AS (SELECT *, CASE json_type(j, '$."id"') WHEN 'VARCHAR' THEN j ->> '$."id"' WHEN 'NULL' THEN NULL ELSE CAST(json_extract(j, '$."id"') AS VARCHAR) END AS id,
                  CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
                       THEN TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP) END AS t FROM o),
     l AS (SELECT DISTINCT 'vehicle_data' AS topic, id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM vehicle_data
           UNION ALL SELECT DISTINCT 'gps_data' AS topic, id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM gps_data
           UNION ALL SELECT DISTINCT 'traffic_data' AS topic, id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM traffic_data
           UNION ALL SELECT DISTINCT 'weather_data' AS topic, id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM weather_data
           UNION ALL SELECT DISTINCT 'emergency_data' AS topic, id, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM emergency_data),
     n AS (SELECT topic, arg_min(struct_pack(d := CAST(t AS DATE)), struct_pack(s := sent, p := "partition", o := "offset")).d AS d FROM r
           WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM l WHERE l.topic = r.topic AND l.id = r.id) GROUP BY topic, id),
     c AS (SELECT topic, d, 1 AS landed FROM l WHERE id IS NOT NULL UNION ALL SELECT topic, d, 0 FROM n)
SELECT topic AS table_name, d AS event_date, CAST(sum(landed) AS BIGINT) AS n_before, CAST(sum(1 - landed) AS BIGINT) AS n_added, count(*) AS n_after
FROM c GROUP BY topic, d
