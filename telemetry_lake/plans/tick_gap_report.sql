-- Gaps between consecutive records of a device longer than 60 s and at most 600 s.
WITH v AS (SELECT DISTINCT id, deviceId, "timestamp" FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     l AS (SELECT *, lag("timestamp") OVER (PARTITION BY deviceId ORDER BY "timestamp", id) AS pts FROM v),
     g AS (SELECT *, (epoch_us("timestamp") - epoch_us(pts)) / 1e6 AS gap_s FROM l)
SELECT deviceId, pts AS gap_start, "timestamp" AS gap_end, gap_s
FROM g
WHERE gap_s > 60 AND gap_s <= 600
