-- The raw topic with the integer batch_id of each JSON object value.
WITH raw AS (SELECT *, try(decode(value)) AS s FROM score_topic),
obj AS (SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END AS is_object FROM raw)
SELECT key, value, topic, partition, "offset", timestamp, timestampType,
       CASE WHEN is_object AND json_type(s, '$.batch_id') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(s, '$.batch_id') AS BIGINT) END AS batch_id
FROM obj
