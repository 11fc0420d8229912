-- Score records as keyed JSON messages per batch of 100 seq values.
WITH b AS (
  SELECT (seq - ((seq % 100) + 100) % 100) // 100 AS batch_id,
         list(name ORDER BY seq) AS names, list(score ORDER BY seq) AS scores,
         list(nationality ORDER BY seq) AS nationalities
  FROM score_records GROUP BY 1)
SELECT batch_id, t.type, encode(t.type) AS key,
       encode(CASE t.type
         WHEN 'name' THEN json_object('type', 'name', 'batch_id', batch_id, 'data', names)
         WHEN 'score' THEN json_object('type', 'score', 'batch_id', batch_id, 'data', scores)
         ELSE json_object('type', 'nationality', 'batch_id', batch_id, 'data', nationalities) END::VARCHAR) AS value
FROM b, (VALUES ('name'), ('score'), ('nationality')) AS t(type)
