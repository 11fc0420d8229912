-- Column batches zipped by position up to the shortest list.
SELECT batch_id, CAST(i - 1 AS INTEGER) AS pos, names[i] AS name, scores[i] AS score, nationalities[i] AS nationality
FROM column_batches, range(1, least(len(names), len(scores), len(nationalities)) + 1) AS t(i)
WHERE names IS NOT NULL AND scores IS NOT NULL AND nationalities IS NOT NULL
