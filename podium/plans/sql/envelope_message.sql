-- Type and data line of every JSON-object message.
WITH raw AS (SELECT partition, "offset", try(decode(value)) AS s FROM score_topic WHERE value IS NOT NULL),
obj AS (SELECT partition, "offset", s FROM raw
        WHERE CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END),
msgs AS (SELECT partition, "offset", json_extract_string(s, '$.type') AS type,
                coalesce(TRY_CAST(json_extract(s, '$.batch_id') AS BIGINT), 0) AS batch_id,
                json_extract(s, '$.data') AS data
         FROM obj)
SELECT partition, "offset",
       'Type: ' || type || ', Data: ' || CASE WHEN json_type(data) <> 'NULL' THEN CAST(data AS VARCHAR) END AS message
FROM msgs
