-- Changelog rows: +I, -U, +U, -D.
WITH ch AS (SELECT DISTINCT * FROM player_changes)
SELECT lsn, 1 AS step, '+I' AS kind, after.id, after.name, after.nationality, after.score FROM ch WHERE op = 'c'
UNION ALL SELECT lsn, 0, '-U', before.id, before.name, before.nationality, before.score FROM ch WHERE op = 'u'
UNION ALL SELECT lsn, 1, '+U', after.id, after.name, after.nationality, after.score FROM ch WHERE op = 'u'
UNION ALL SELECT lsn, 0, '-D', before.id, before.name, before.nationality, before.score FROM ch WHERE op = 'd'
