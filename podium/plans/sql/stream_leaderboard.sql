-- Group summary with the best group marked, over deduplicated records.
WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS k FROM score_records) WHERE k = 1),
stats AS (SELECT nationality, min(seq) AS group_seq, avg(score) AS average_score FROM kept GROUP BY nationality),
tops AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY score DESC, seq) AS r
                        FROM kept WHERE score IS NOT NULL) WHERE r = 1),
summ AS (SELECT s.nationality, s.average_score,
                coalesce(t.name, 'None') || ' (' || CAST(t.score AS VARCHAR) || ')' AS top_player, s.group_seq
         FROM stats s JOIN tops t ON s.nationality IS NOT DISTINCT FROM t.nationality)
SELECT *, row_number() OVER (ORDER BY average_score DESC, group_seq) = 1 AS is_best FROM summ
