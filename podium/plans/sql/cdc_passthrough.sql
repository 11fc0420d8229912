-- Each change with the image it leaves (c, u) or removes (d).
WITH ch AS (SELECT DISTINCT * FROM player_changes),
img AS (SELECT lsn, ts, op, CASE WHEN op IN ('c', 'u') THEN after WHEN op = 'd' THEN before END AS r FROM ch)
SELECT lsn, ts, op, r.id AS id, r.name AS name, r.nationality AS nationality, r.score AS score FROM img
