-- Kind-tagged changelog lines, null fields printed as null.
WITH ch AS (SELECT DISTINCT * FROM player_changes),
log AS (
  SELECT lsn, 1 AS step, '+I' AS kind, after AS r FROM ch WHERE op = 'c'
  UNION ALL SELECT lsn, 0, '-U', before FROM ch WHERE op = 'u'
  UNION ALL SELECT lsn, 1, '+U', after FROM ch WHERE op = 'u'
  UNION ALL SELECT lsn, 0, '-D', before FROM ch WHERE op = 'd')
SELECT CAST(lsn AS BIGINT) AS lsn, CAST(step AS INTEGER) AS step,
       kind || '[' || coalesce(CAST(r.id AS VARCHAR), 'null') || ', ' || coalesce(r.name, 'null') || ', '
       || coalesce(r.nationality, 'null') || ', ' || coalesce(CAST(r.score AS VARCHAR), 'null') || ']' AS line
FROM log
