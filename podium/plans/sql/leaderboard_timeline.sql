-- The leaderboard over every prefix of the complete batches, each computed anew.
WITH raw AS (SELECT partition, "offset", try(decode(value)) AS s FROM score_topic WHERE value IS NOT NULL),
obj AS (SELECT partition, "offset", s FROM raw
        WHERE CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END),
msgs AS (SELECT partition, "offset", json_extract_string(s, '$.type') AS type, json_type(s, '$.type') AS type_kind,
                coalesce(TRY_CAST(json_extract(s, '$.batch_id') AS BIGINT), 0) AS batch_id,
                json_extract(s, '$.data') AS data, json_type(s, '$.data') AS data_kind
         FROM obj),
listed AS (SELECT * FROM msgs WHERE type_kind = 'VARCHAR' AND type IN ('name', 'score', 'nationality')
           AND data_kind = 'ARRAY'),
routed AS (SELECT * FROM listed
           WHERE coalesce(list_bool_and(list_transform(from_json(data, '["JSON"]'),
             lambda e: json_type(e) IN ('NULL', CASE WHEN type = 'score' THEN 'BIGINT' ELSE 'VARCHAR' END,
                                   CASE WHEN type = 'score' THEN 'UBIGINT' ELSE 'VARCHAR' END))), true)),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id, type ORDER BY "offset" DESC, partition DESC) AS r
                          FROM routed) WHERE r = 1),
assembled AS (
  SELECT batch_id,
         any_value(from_json(data, '["VARCHAR"]')) FILTER (WHERE type = 'name') AS names,
         any_value(from_json(data, '["BIGINT"]')) FILTER (WHERE type = 'score') AS scores,
         any_value(from_json(data, '["VARCHAR"]')) FILTER (WHERE type = 'nationality') AS nationalities
  FROM latest GROUP BY batch_id),
recs AS (
  SELECT batch_id, i - 1 AS pos, names[i] AS name, scores[i] AS score, nationalities[i] AS nationality
  FROM assembled, range(1, least(len(names), len(scores), len(nationalities)) + 1) AS t(i)
  WHERE len(names) > 0 AND len(scores) > 0 AND len(nationalities) > 0),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_id, pos) AS rn FROM recs) WHERE rn = 1),
prefixes AS (SELECT b.batch_id AS upto, k.* FROM (SELECT DISTINCT batch_id FROM recs) b
             JOIN kept k ON k.batch_id <= b.batch_id),
stats AS (SELECT upto, nationality, min((batch_id, pos)) AS g, avg(score) AS average FROM prefixes GROUP BY upto, nationality),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY upto ORDER BY average DESC, g) AS r
                        FROM stats WHERE average IS NOT NULL) WHERE r = 1),
tops AS (SELECT * FROM (
           SELECT p.upto, p.name, p.score,
                  row_number() OVER (PARTITION BY p.upto ORDER BY p.score DESC, s.g, p.batch_id, p.pos) AS r
           FROM prefixes p JOIN stats s ON p.upto = s.upto AND p.nationality IS NOT DISTINCT FROM s.nationality
           WHERE p.score IS NOT NULL) WHERE r <= 3),
three AS (SELECT upto, list(coalesce(name, 'None') || ' (' || CAST(score AS VARCHAR) || ')' ORDER BY r) AS top_three
          FROM tops GROUP BY upto),
counts AS (SELECT upto, count(*) AS athletes FROM prefixes GROUP BY upto)
SELECT c.upto AS batch_id, c.athletes, b.nationality AS best_nationality, b.average AS best_average,
       coalesce(t.top_three, []) AS top_three
FROM counts c LEFT JOIN best b ON b.upto = c.upto LEFT JOIN three t ON t.upto = c.upto
