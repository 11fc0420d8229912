-- Names with at least two distinct records.
SELECT name, count(DISTINCT seq) AS records, min(seq) AS first_seq,
       count(DISTINCT nationality) AS nationalities
FROM score_records WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT seq) >= 2
