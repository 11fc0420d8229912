-- Latest list per batch and type.
WITH raw AS (SELECT partition, "offset", try(decode(value)) AS s FROM score_topic WHERE value IS NOT NULL),
obj AS (SELECT partition, "offset", s FROM raw
        WHERE CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END),
msgs AS (SELECT partition, "offset", json_extract_string(s, '$.type') AS type,
                coalesce(TRY_CAST(json_extract(s, '$.batch_id') AS BIGINT), 0) AS batch_id,
                json_extract(s, '$.data') AS data
         FROM obj),
routed AS (SELECT * FROM msgs WHERE type IN ('name', 'score', 'nationality')),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, type ORDER BY "offset" DESC, partition DESC) AS r
                          FROM routed) WHERE r = 1),
assembled AS (
  SELECT batch_id,
         any_value(CASE WHEN json_type(data) = 'ARRAY' THEN from_json(data, '["VARCHAR"]') END) FILTER (WHERE type = 'name') AS names,
         any_value(CASE WHEN json_type(data) = 'ARRAY' THEN from_json(data, '["BIGINT"]') END) FILTER (WHERE type = 'score') AS scores,
         any_value(CASE WHEN json_type(data) = 'ARRAY' THEN from_json(data, '["VARCHAR"]') END) FILTER (WHERE type = 'nationality') AS nationalities
  FROM latest GROUP BY batch_id)
SELECT * FROM assembled
