-- The emergency topic's messages with key and value as text.
SELECT "partition", "offset", decode(key) AS key_text, decode(value) AS value_text, "timestamp" AS broker_time
FROM feed_messages
WHERE topic = 'emergency_data'
