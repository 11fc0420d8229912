-- Each nationality's three best kept records.
WITH kept AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY seq) AS rn FROM score_records) WHERE rn = 1)
SELECT nationality, CAST(place AS INTEGER) AS place, seq, name, score FROM (
  SELECT *, row_number() OVER (PARTITION BY nationality ORDER BY score DESC, seq) AS place
  FROM kept WHERE score IS NOT NULL) WHERE place <= 3
