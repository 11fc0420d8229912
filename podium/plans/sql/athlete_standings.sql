-- Places of all athletes now and at the snapshot, each table ranked as a whole.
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
tables AS (SELECT 'now' AS moment, id, name, nationality, score FROM last WHERE rn = 1 AND alive
           UNION ALL SELECT 'then', id, name, nationality, score FROM players),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY moment, name ORDER BY id) AS r FROM tables) WHERE r = 1),
grouped AS (SELECT *, min(id) OVER (PARTITION BY moment, nationality) AS g FROM kept),
placed AS (SELECT moment, name, nationality, score,
                  row_number() OVER (PARTITION BY moment ORDER BY score DESC, g, id) AS place,
                  row_number() OVER (PARTITION BY moment, nationality ORDER BY score DESC, id) AS national_place
           FROM grouped WHERE score IS NOT NULL)
SELECT n.name, n.nationality, n.score, n.place, n.national_place, t.place - n.place AS moved
FROM placed n LEFT JOIN placed t ON t.moment = 'then' AND t.name IS NOT DISTINCT FROM n.name
WHERE n.moment = 'now'
