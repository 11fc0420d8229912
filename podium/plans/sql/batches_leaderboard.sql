-- Report lines over column batches zipped by position.
WITH recs AS (
  SELECT batch_id, i - 1 AS pos, names[i] AS name, scores[i] AS score, nationalities[i] AS nationality
  FROM column_batches, range(1, least(len(names), len(scores), len(nationalities)) + 1) AS t(i)
  WHERE len(names) > 0 AND len(scores) > 0 AND len(nationalities) > 0),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY batch_id, pos) AS rn FROM recs) WHERE rn = 1),
stats AS (SELECT nationality, min((batch_id, pos)) AS g, avg(score) AS average_score FROM kept GROUP BY nationality),
tops AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY score DESC, batch_id, pos) AS r
                        FROM kept WHERE score IS NOT NULL) WHERE r = 1),
best AS (SELECT k.name, k.score, row_number() OVER (ORDER BY k.score DESC, s.g, k.batch_id, k.pos) AS r
         FROM kept k JOIN stats s ON k.nationality IS NOT DISTINCT FROM s.nationality WHERE k.score IS NOT NULL)
SELECT 'group' AS section, CAST(row_number() OVER (ORDER BY s.g) AS INTEGER) AS position,
       coalesce(s.nationality, 'None') || ': Avg=' || printf('%.1f', s.average_score) || ', Top='
       || coalesce(t.name, 'None') || ' (' || CAST(t.score AS VARCHAR) || ')' AS line
FROM stats s JOIN tops t ON s.nationality IS NOT DISTINCT FROM t.nationality
UNION ALL
SELECT * FROM (SELECT 'best', 1, 'Best Group: ' || coalesce(nationality, 'None') || ' (Avg=' || printf('%.1f', average_score) || ')'
               FROM stats WHERE average_score IS NOT NULL ORDER BY average_score DESC, g LIMIT 1)
UNION ALL
SELECT 'top', 1, 'Top Three: ' || string_agg(coalesce(name, 'None') || ' (' || CAST(score AS VARCHAR) || ')', ', ' ORDER BY r)
FROM best WHERE r <= 3 HAVING count(*) > 0
