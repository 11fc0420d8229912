-- Names on which the score feed and the current player table disagree.
WITH ch AS (SELECT DISTINCT * FROM player_changes WHERE ts > TIMESTAMPTZ '2026-08-01 00:00:00+00'),
acts AS (
  SELECT id, name, nationality, score, CAST(-1 AS HUGEINT) AS lsn, 1 AS step, true AS alive FROM players
  UNION ALL
  SELECT before.id, NULL, NULL, NULL, lsn, 0, false FROM ch WHERE op IN ('u', 'd')
  UNION ALL
  SELECT after.id, after.name, after.nationality, after.score, lsn, 1, true FROM ch WHERE op IN ('c', 'u')
),
last AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, step DESC) AS rn
         FROM acts WHERE id IS NOT NULL),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY id) AS k
                     FROM last WHERE rn = 1 AND alive AND name IS NOT NULL) WHERE k = 1),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS k
                     FROM score_records WHERE name IS NOT NULL) WHERE k = 1)
SELECT coalesce(f.name, t.name) AS name,
       CASE WHEN t.k IS NULL THEN 'feed_only' WHEN f.k IS NULL THEN 'table_only' ELSE 'differs' END AS status,
       f.nationality, f.score, t.nationality, t.score
FROM f FULL JOIN t ON f.name = t.name
WHERE f.k IS NULL OR t.k IS NULL OR f.nationality IS DISTINCT FROM t.nationality
   OR f.score IS DISTINCT FROM t.score
