-- Best nationality with its average and the labels of the three best records.
WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS rn FROM score_records) WHERE rn = 1),
stats AS (SELECT nationality, min(seq) AS group_seq, avg(score) AS average_score FROM kept GROUP BY nationality),
best AS (SELECT nationality, average_score FROM stats WHERE average_score IS NOT NULL ORDER BY average_score DESC, group_seq LIMIT 1),
top3 AS (SELECT coalesce(k.name, 'None') || ' (' || CAST(k.score AS VARCHAR) || ')' AS label,
                row_number() OVER (ORDER BY k.score DESC, s.group_seq, k.seq) AS r
         FROM kept k JOIN stats s ON k.nationality IS NOT DISTINCT FROM s.nationality WHERE k.score IS NOT NULL)
SELECT {'nationality': b.nationality, 'average_score': b.average_score} AS best_group,
       (SELECT list(label ORDER BY r) FROM top3 WHERE r <= 3) AS top_three_individuals
FROM best b
