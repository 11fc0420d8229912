-- Names whose records disagree on nationality or score (null counts as a value).
SELECT * FROM (
  SELECT name, min(seq) AS kept_seq,
         CAST(count(DISTINCT nationality) + max(CASE WHEN nationality IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS nationality_values,
         CAST(count(DISTINCT score) + max(CASE WHEN score IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS score_values
  FROM score_records WHERE name IS NOT NULL GROUP BY name)
WHERE nationality_values > 1 OR score_values > 1
