-- One row per lsn.
SELECT DISTINCT * FROM player_changes
