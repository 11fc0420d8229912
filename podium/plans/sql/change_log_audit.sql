-- Changes that do not fit the table as the log had left it, by the previous action on each id.
WITH ch AS (SELECT DISTINCT * FROM player_changes WHERE ts > TIMESTAMPTZ '2026-08-01 00:00:00+00'),
acts AS (
  SELECT id, name, nationality, score, -1 AS lsn, 1 AS step, CAST(NULL AS TIMESTAMPTZ) AS ts, false AS whole FROM players
  UNION ALL
  SELECT before.id, before.name, before.nationality, before.score, lsn, 0, ts, op = 'd' OR after IS NOT NULL
  FROM ch WHERE op IN ('u', 'd') AND before IS NOT NULL
  UNION ALL
  SELECT after.id, after.name, after.nationality, after.score, lsn, 1, ts, op = 'c' OR before IS NOT NULL
  FROM ch WHERE op IN ('c', 'u') AND after IS NOT NULL
),
compared AS (SELECT *, lag((name, nationality, score)) OVER w AS found, coalesce(lag(step) OVER w = 1, false) AS there
             FROM acts WINDOW w AS (PARTITION BY id ORDER BY lsn, step)),
faults AS (SELECT lsn, ts, id, step, CASE WHEN step = 0 AND NOT there THEN 'missing'
                  WHEN step = 0 AND found IS DISTINCT FROM (name, nationality, score) THEN 'differs'
                  WHEN step = 1 AND there THEN 'exists' END AS fault
           FROM compared WHERE whole)
SELECT lsn, ts, id, fault FROM (SELECT *, row_number() OVER (PARTITION BY lsn ORDER BY step) AS r FROM faults WHERE fault IS NOT NULL)
WHERE r = 1
