-- Report line per nationality with a non-null score.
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
SELECT s.group_seq, s.nationality,
       coalesce(s.nationality, 'None') || ': Avg=' || printf('%.1f', s.average_score) || ', Top='
       || coalesce(t.name, 'None') || ' (' || CAST(t.score AS VARCHAR) || ')' AS line
FROM stats s JOIN tops t ON s.nationality IS NOT DISTINCT FROM t.nationality
