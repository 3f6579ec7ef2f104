-- Distinct images among the snapshots, by their bytes.
WITH t AS (SELECT DISTINCT id, "timestamp" AS ts, snapshot FROM traffic_data),
     i AS (SELECT id, ts, from_base64(snapshot) AS image FROM t
           WHERE CASE WHEN length(snapshot) % 4 = 0 THEN regexp_full_match(snapshot, '[A-Za-z0-9+/]+={0,2}') END)
SELECT sha256(image) AS image_sha256, any_value(octet_length(image)) AS n_bytes, count(*) AS n_records, min(ts) AS first_seen, max(ts) AS last_seen
FROM i GROUP BY 1
