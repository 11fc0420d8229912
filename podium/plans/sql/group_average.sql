-- Mean score per nationality over deduplicated records.
WITH kept AS (
  SELECT seq, name, score, nationality FROM (
    SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS rn FROM score_records
  ) WHERE rn = 1
)
SELECT nationality, avg(score) AS average_score FROM kept GROUP BY nationality
