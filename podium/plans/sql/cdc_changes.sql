-- Every stored change event, replays included.
SELECT lsn, ts, op, before, after FROM player_changes
