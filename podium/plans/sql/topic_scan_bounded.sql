-- With no saved positions, every message up to the end present.
SELECT partition, "offset", key, value FROM score_topic
