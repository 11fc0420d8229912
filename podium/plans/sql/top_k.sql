-- The three best kept records: score desc, group first seq, seq.
WITH kept AS (
  SELECT seq, name, score, nationality FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS rn FROM score_records
  ) WHERE rn = 1
),
stats AS (
  SELECT nationality, min(seq) AS group_seq, avg(score) AS average_score, count(score) AS scored
  FROM kept GROUP BY nationality
),
tops AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY score DESC NULLS LAST, seq) AS r
    FROM kept WHERE score IS NOT NULL
  ) WHERE r = 1
)
SELECT CAST(row_number() OVER (ORDER BY k.score DESC, s.group_seq, k.seq) AS INTEGER) AS rank,
       k.seq, k.name, k.score, k.nationality
FROM kept k JOIN stats s ON k.nationality IS NOT DISTINCT FROM s.nationality
WHERE k.score IS NOT NULL
ORDER BY k.score DESC, s.group_seq, k.seq LIMIT 3
