-- Every stored message, unchanged.
SELECT key, value, topic, partition, "offset", timestamp, timestampType FROM score_topic
