-- The player table rebuilt at the end of every day with a change, then ranked by nationality.
WITH ch AS (SELECT DISTINCT *, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM player_changes
            WHERE ts > TIMESTAMPTZ '2026-08-01 00:00:00+00'),
days AS (SELECT day, lag(day) OVER (ORDER BY day) AS day_before FROM (SELECT DISTINCT day FROM ch)),
acts AS (
  SELECT id, name, nationality, score, CAST(-1 AS HUGEINT) AS lsn, 1 AS step, true AS alive, DATE '0001-01-01' AS since
  FROM players
  UNION ALL
  SELECT before.id, NULL, NULL, NULL, lsn, 0, false, day FROM ch WHERE op IN ('u', 'd')
  UNION ALL
  SELECT after.id, after.name, after.nationality, after.score, lsn, 1, true, day FROM ch WHERE op IN ('c', 'u')
),
last AS (SELECT d.day, a.*, row_number() OVER (PARTITION BY d.day, id ORDER BY lsn DESC, step DESC) AS rn
         FROM days d JOIN acts a ON a.since <= d.day WHERE id IS NOT NULL),
kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, name ORDER BY id) AS k
                        FROM last WHERE rn = 1 AND alive) WHERE k = 1),
groups AS (SELECT day, nationality, avg(score) AS average_score, min(id) AS lowest_id
           FROM kept GROUP BY day, nationality HAVING count(score) > 0),
tops AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY day, nationality ORDER BY score DESC, id) AS r
                        FROM kept WHERE score IS NOT NULL) WHERE r = 1),
placed AS (SELECT g.day, g.nationality, g.average_score,
                  coalesce(t.name, 'None') || ' (' || CAST(t.score AS VARCHAR) || ')' AS top_player,
                  CAST(row_number() OVER (PARTITION BY g.day ORDER BY g.average_score DESC, g.lowest_id) AS INTEGER) AS place
           FROM groups g JOIN tops t ON g.day = t.day AND g.nationality IS NOT DISTINCT FROM t.nationality)
SELECT p.day, p.nationality, p.average_score, p.top_player, p.place, b.place - p.place AS moved
FROM placed p JOIN days d ON p.day = d.day
LEFT JOIN placed b ON b.day = d.day_before AND b.nationality IS NOT DISTINCT FROM p.nationality
