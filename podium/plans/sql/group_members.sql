-- Each nationality's kept records nested in seq order.
WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS rn FROM score_records) WHERE rn = 1)
SELECT nationality, min(seq) AS group_seq,
       list({'seq': seq, 'name': name, 'score': score} ORDER BY seq) AS members
FROM kept GROUP BY nationality
