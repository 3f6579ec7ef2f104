-- Messages, payload bytes and distinct keys per topic and UTC broker hour.
SELECT topic, to_timestamp(floor(epoch_us("timestamp") / 3600000000) * 3600) AS hour_start,
       count(*) AS n_messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS n_bytes,
       count(DISTINCT key) AS n_keys
FROM feed_messages
WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
