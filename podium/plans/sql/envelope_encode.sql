-- Three keyed JSON messages per column batch.
SELECT batch_id, t.type, encode(t.type) AS key,
       encode(CASE t.type
         WHEN 'name' THEN json_object('type', 'name', 'batch_id', batch_id, 'data', names)
         WHEN 'score' THEN json_object('type', 'score', 'batch_id', batch_id, 'data', scores)
         ELSE json_object('type', 'nationality', 'batch_id', batch_id, 'data', nationalities) END::VARCHAR) AS value
FROM column_batches, (VALUES ('name'), ('score'), ('nationality')) AS t(type)
