-- Report lines: one per group, the best group, the top three.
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
),
best AS (
  SELECT k.name, k.score, row_number() OVER (ORDER BY k.score DESC, s.group_seq, k.seq) AS r
  FROM kept k JOIN stats s ON k.nationality IS NOT DISTINCT FROM s.nationality
  WHERE k.score IS NOT NULL
)
SELECT 'group' AS section,
       CAST(row_number() OVER (ORDER BY s.group_seq) AS INTEGER) AS position,
       coalesce(s.nationality, 'None') || ': Avg=' || printf('%.1f', s.average_score) || ', Top='
       || coalesce(t.name, 'None') || ' (' || CAST(t.score AS VARCHAR) || ')' AS line
FROM stats s JOIN tops t ON s.nationality IS NOT DISTINCT FROM t.nationality
UNION ALL
SELECT * FROM (
  SELECT 'best', 1, 'Best Group: ' || coalesce(nationality, 'None') || ' (Avg=' || printf('%.1f', average_score) || ')'
  FROM stats WHERE average_score IS NOT NULL ORDER BY average_score DESC, group_seq LIMIT 1)
UNION ALL
SELECT 'top', 1, 'Top Three: ' || string_agg(coalesce(name, 'None') || ' (' || CAST(score AS VARCHAR) || ')', ', ' ORDER BY r)
FROM best WHERE r <= 3 HAVING count(*) > 0
