-- Label of every stored record.
SELECT seq, coalesce(name, 'None') || ' (' || coalesce(CAST(score AS VARCHAR), 'None') || ')' AS label
FROM score_records
