-- Topic batches that lack a list or whose winning lists differ in length.
WITH raw AS (SELECT partition, "offset", try(decode(value)) AS s FROM score_topic WHERE value IS NOT NULL),
obj AS (SELECT partition, "offset", s FROM raw
        WHERE CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END),
msgs AS (SELECT partition, "offset", json_extract_string(s, '$.type') AS type,
                coalesce(TRY_CAST(json_extract(s, '$.batch_id') AS BIGINT), 0) AS batch_id,
                json_extract(s, '$.data') AS data
         FROM obj WHERE json_type(s, '$.type') = 'VARCHAR'),
fit AS (SELECT * FROM msgs WHERE type IN ('name', 'score', 'nationality') AND json_type(data) = 'ARRAY'
          AND len(list_filter(json_extract(data, '$[*]'), lambda e: NOT (json_type(e) = 'NULL'
                OR CASE WHEN type = 'score' THEN json_type(e) IN ('BIGINT', 'UBIGINT')
                        ELSE json_type(e) = 'VARCHAR' END))) = 0),
latest AS (SELECT *, json_array_length(data) AS n FROM (
             SELECT *, row_number() OVER (PARTITION BY batch_id, type ORDER BY "offset" DESC, partition DESC) AS r
             FROM fit) WHERE r = 1),
sizes AS (SELECT batch_id, max(n) FILTER (WHERE type = 'name') AS names,
                 max(n) FILTER (WHERE type = 'score') AS scores,
                 max(n) FILTER (WHERE type = 'nationality') AS nationalities,
                 sum(n) AS total, CASE WHEN count(*) = 3 THEN min(n) ELSE 0 END AS records, count(*) AS lists
          FROM latest GROUP BY batch_id)
SELECT batch_id, names, scores, nationalities, records, total - 3 * records AS lost
FROM sizes WHERE lists < 3 OR names <> scores OR scores <> nationalities
