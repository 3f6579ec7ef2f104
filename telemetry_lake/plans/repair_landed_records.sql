-- Records that lack their device, time or position, each completed where complete records of other feeds agree.
WITH u AS (SELECT DISTINCT 'vehicle_data' AS t, id, deviceId AS d, "timestamp" AS ts, location FROM vehicle_data
           UNION ALL SELECT DISTINCT 'traffic_data' AS t, id, deviceId AS d, "timestamp" AS ts, location FROM traffic_data
           UNION ALL SELECT DISTINCT 'weather_data' AS t, id, deviceId AS d, "timestamp" AS ts, location FROM weather_data
           UNION ALL SELECT DISTINCT 'emergency_data' AS t, id, deviceId AS d, "timestamp" AS ts, location FROM emergency_data),
     r AS (SELECT t, id, d, ts, CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2
             AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE')
             THEN [CAST(json_extract(location, '$[0]') AS DOUBLE), CAST(json_extract(location, '$[1]') AS DOUBLE)] END END AS p FROM u),
     m AS (SELECT *, CAST(d IS NULL AS INTEGER) + CAST(ts IS NULL AS INTEGER) + CAST(p IS NULL AS INTEGER) AS n FROM r),
     c AS (SELECT * FROM m WHERE n = 0),
     f AS (SELECT m.t, m.id, min(c.d) AS d, min(c.ts) AS ts, min(c.p) AS p
           FROM m JOIN c ON m.n = 1 AND c.t <> m.t AND (m.d IS NULL OR c.d = m.d) AND (m.ts IS NULL OR c.ts = m.ts) AND (m.p IS NULL OR c.p = m.p)
           GROUP BY m.t, m.id HAVING count(DISTINCT (c.d, c.ts, c.p)) = 1)
SELECT m.t AS table_name, m.id, m.n AS n_missing, f.id IS NOT NULL AS repaired, coalesce(m.d, f.d) AS deviceId,
       coalesce(m.ts, f.ts) AS "timestamp", coalesce(m.p, f.p)[1] AS latitude, coalesce(m.p, f.p)[2] AS longitude
FROM m LEFT JOIN f ON m.t = f.t AND m.id = f.id WHERE m.n > 0
