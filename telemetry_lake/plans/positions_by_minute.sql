-- Each device at every whole minute that it reported on or that lies between two records at most 600 s apart.
WITH v AS (SELECT DISTINCT id, deviceId, epoch_us("timestamp") AS t,
                  CASE WHEN json_valid(location) THEN CASE WHEN json_type(location) = 'ARRAY' AND json_array_length(location) = 2
             AND json_type(location, '$[0]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE') AND json_type(location, '$[1]') IN ('BIGINT','UBIGINT','HUGEINT','DOUBLE')
             THEN [CAST(json_extract(location, '$[0]') AS DOUBLE), CAST(json_extract(location, '$[1]') AS DOUBLE)] END END AS p
           FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     u AS (SELECT deviceId, t, arg_max(p, id) AS p FROM v WHERE p IS NOT NULL GROUP BY ALL),
     l AS (SELECT *, lag(t) OVER w AS t0, lag(p) OVER w AS p0 FROM u WINDOW w AS (PARTITION BY deviceId ORDER BY t)),
     m AS (SELECT *, unnest(generate_series(CASE WHEN t - t0 <= 600000000 THEN t0 // 60000000 + 1
                                                 ELSE (t + 59999999) // 60000000 END, t // 60000000)) * 60000000 AS mark FROM l)
SELECT deviceId, make_timestamp(mark) AS "minute",
       CASE WHEN mark = t THEN p[1] ELSE p0[1] + (p[1] - p0[1]) * ((mark - t0) / (t - t0)) END AS latitude,
       CASE WHEN mark = t THEN p[2] ELSE p0[2] + (p[2] - p0[2]) * ((mark - t0) / (t - t0)) END AS longitude,
       mark = t AS reported
FROM m
