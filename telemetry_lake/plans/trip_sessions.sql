-- Trips: a new trip at a device's first record and after every silence over 600 s.
WITH v AS (SELECT DISTINCT id, deviceId, "timestamp" FROM vehicle_data WHERE deviceId IS NOT NULL AND "timestamp" IS NOT NULL),
     l AS (SELECT *, lag("timestamp") OVER (PARTITION BY deviceId ORDER BY "timestamp", id) AS pts FROM v),
     g AS (SELECT *, (epoch_us("timestamp") - epoch_us(pts)) / 1e6 AS gap_s FROM l),
     s AS (SELECT *, sum(CASE WHEN pts IS NULL OR gap_s > 600 THEN 1 ELSE 0 END)
                     OVER (PARTITION BY deviceId ORDER BY "timestamp", id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS trip_no
           FROM g)
SELECT deviceId, CAST(trip_no AS INTEGER) AS trip_no, min("timestamp") AS start_ts, max("timestamp") AS end_ts, count(*) AS n_ticks,
       (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS duration_s
FROM s
GROUP BY deviceId, trip_no
