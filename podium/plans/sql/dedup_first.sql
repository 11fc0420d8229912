-- Each name's first record by seq (null is one name).
WITH kept AS (
  SELECT seq, name, score, nationality FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS rn FROM score_records
  ) WHERE rn = 1
)
SELECT seq, name, score, nationality FROM kept
