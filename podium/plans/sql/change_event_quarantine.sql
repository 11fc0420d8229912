-- Faulty changes with the first reason.
WITH ch AS (SELECT DISTINCT * FROM player_changes),
r AS (SELECT lsn, CASE
    WHEN op NOT IN ('c', 'u', 'd') THEN 'bad_op'
    WHEN NOT (CASE WHEN op = 'c' THEN before IS NULL AND after IS NOT NULL
                   WHEN op = 'u' THEN before IS NOT NULL AND after IS NOT NULL
                   ELSE before IS NOT NULL AND after IS NULL END) THEN 'bad_images'
    WHEN (before IS NOT NULL AND before.id IS NULL) OR (after IS NOT NULL AND after.id IS NULL) THEN 'null_key'
  END AS reason FROM ch)
SELECT lsn, reason FROM r WHERE reason IS NOT NULL
