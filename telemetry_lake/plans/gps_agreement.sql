-- Per device: GPS speed against vehicle speed at the same ticks.
WITH g AS (SELECT DISTINCT * FROM gps_data),
     v AS (SELECT DISTINCT * FROM vehicle_data),
     p AS (SELECT v.deviceId, g.speed - v.speed AS gap
           FROM g JOIN v ON g.deviceId = v.deviceId AND g."timestamp" = v."timestamp"
           WHERE g.speed IS NOT NULL AND v.speed IS NOT NULL)
SELECT deviceId, count(*) AS n_pairs, avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap, avg(gap) AS mean_gap
FROM p
GROUP BY deviceId
