-- Column batches without the positions of athletes deleted from the player table.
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
erased AS (SELECT list(DISTINCT before.name) AS names FROM player_changes
           WHERE op = 'd' AND before.name IS NOT NULL
             AND before.name NOT IN (SELECT name FROM last WHERE rn = 1 AND alive AND name IS NOT NULL)),
kept AS (SELECT b.batch_id, b.names, b.scores, b.nationalities,
                list_transform(b.names, lambda n: NOT coalesce(list_contains(e.names, n), false)) AS keep
         FROM column_batches b, erased e)
SELECT batch_id, list_filter(names, lambda x, i: coalesce(keep[i], true)) AS names,
       list_filter(scores, lambda x, i: coalesce(keep[i], true)) AS scores,
       list_filter(nationalities, lambda x, i: coalesce(keep[i], true)) AS nationalities
FROM kept
