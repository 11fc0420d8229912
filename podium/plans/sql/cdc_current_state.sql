-- Snapshot plus the later changes, replayed in lsn order.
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
         FROM acts WHERE id IS NOT NULL)
SELECT id, name, nationality, score FROM last WHERE rn = 1 AND alive
