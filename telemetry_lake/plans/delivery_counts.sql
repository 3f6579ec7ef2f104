-- Messages per topic and partition with offset and broker-time ranges.
SELECT topic, "partition", count(*) AS n_messages, min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_broker_time, max("timestamp") AS last_broker_time
FROM feed_messages
GROUP BY 1, 2
