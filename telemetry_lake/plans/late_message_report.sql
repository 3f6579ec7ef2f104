-- Per topic: messages reaching the broker more than 120 s after their event time.
WITH m AS (SELECT *, CASE WHEN value IS NOT NULL THEN try(decode(value)) END AS txt FROM feed_messages),
     f AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN CASE WHEN json_type(txt) = 'OBJECT' THEN txt END END AS j FROM m),
     t AS (SELECT topic, "timestamp" AS broker_time, CASE WHEN json_type(j, '$."timestamp"') = 'VARCHAR' AND regexp_full_match(j ->> '$."timestamp"', '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN timezone('UTC', TRY_CAST(j ->> '$."timestamp"' AS TIMESTAMP)) END AS event_time FROM f WHERE topic IN ('vehicle_data', 'gps_data', 'traffic_data', 'weather_data', 'emergency_data')),
     l AS (SELECT topic, (epoch_us(broker_time) - epoch_us(event_time)) / 1e6 AS lateness
           FROM t WHERE event_time IS NOT NULL AND broker_time IS NOT NULL)
SELECT topic, count(*) AS n_timed, count(*) FILTER (WHERE lateness > 120) AS n_late, max(lateness) AS max_lateness_s,
       count(*) FILTER (WHERE lateness > 120) / count(*) AS p_late
FROM l
GROUP BY topic
