-- One printed line per stored record.
SELECT seq, '+I[' || CAST(seq AS VARCHAR) || ', ' || coalesce(name, 'null') || ', '
       || coalesce(CAST(score AS VARCHAR), 'null') || ', ' || coalesce(nationality, 'null') || ']' AS line
FROM score_records
