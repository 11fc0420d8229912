-- Every player row as a snapshot insert.
SELECT 'r' AS op, id, name, nationality, score FROM players
