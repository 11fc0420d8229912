-- Leaderboard of the current table, record order = id.
WITH ch AS (SELECT DISTINCT * FROM player_changes WHERE ts > TIMESTAMPTZ '2026-08-01 00:00:00+00'),
acts AS (
  SELECT id, name, nationality, score, 0 AS phase, CAST(NULL AS BIGINT) AS lsn, 1 AS step, true AS alive,
         CAST(NULL AS TIMESTAMPTZ) AS ts FROM players
  UNION ALL
  SELECT before.id, before.name, before.nationality, before.score, 1, lsn, 0, false, ts FROM ch WHERE op IN ('u', 'd')
  UNION ALL
  SELECT after.id, after.name, after.nationality, after.score, 1, lsn, 1, true, ts FROM ch WHERE op IN ('c', 'u')
),
last AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY phase DESC, lsn DESC NULLS LAST, step DESC) AS rn
         FROM acts WHERE id IS NOT NULL),
cur AS (SELECT id, name, nationality, score FROM last WHERE rn = 1 AND alive),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS k FROM cur) WHERE k = 1),
stats AS (SELECT nationality, min(id) AS group_seq, avg(score) AS average_score FROM kept GROUP BY nationality),
tops AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY score DESC, id) AS r
                        FROM kept WHERE score IS NOT NULL) WHERE r = 1),
summ AS (SELECT s.nationality, s.average_score,
                coalesce(t.name, 'None') || ' (' || CAST(t.score AS VARCHAR) || ')' AS top_player, s.group_seq
         FROM stats s JOIN tops t ON s.nationality IS NOT DISTINCT FROM t.nationality)
SELECT *, row_number() OVER (ORDER BY average_score DESC, group_seq) = 1 AS is_best FROM summ
