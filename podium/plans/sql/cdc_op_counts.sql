-- Distinct events per op.
SELECT op, count(DISTINCT lsn) AS events FROM player_changes GROUP BY op
