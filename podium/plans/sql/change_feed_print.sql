-- Snapshot lines, then the lines of every change after the snapshot.
WITH ch AS (SELECT DISTINCT * FROM player_changes WHERE ts > TIMESTAMPTZ '2026-08-01 00:00:00+00'),
log AS (
  SELECT CAST(NULL AS BIGINT) AS lsn, 1 AS step, '+I' AS kind, {'id': id, 'name': name, 'nationality': nationality, 'score': score} AS r FROM players
  UNION ALL SELECT lsn, 1, '+I', after FROM ch WHERE op = 'c'
  UNION ALL SELECT lsn, 0, '-U', before FROM ch WHERE op = 'u'
  UNION ALL SELECT lsn, 1, '+U', after FROM ch WHERE op = 'u'
  UNION ALL SELECT lsn, 0, '-D', before FROM ch WHERE op = 'd')
SELECT lsn, CAST(step AS INTEGER) AS step, r.id AS id,
       kind || '[' || coalesce(CAST(r.id AS VARCHAR), 'null') || ', ' || coalesce(r.name, 'null') || ', '
       || coalesce(r.nationality, 'null') || ', ' || coalesce(CAST(r.score AS VARCHAR), 'null') || ']' AS line
FROM log
