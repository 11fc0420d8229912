-- The nationality with the highest average; the first-seen group wins ties.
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
SELECT nationality, average_score FROM stats WHERE average_score IS NOT NULL
ORDER BY average_score DESC, group_seq LIMIT 1
