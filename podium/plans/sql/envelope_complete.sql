-- Batches whose three lists are present and non-empty.
SELECT * FROM column_batches
WHERE len(names) > 0 AND len(scores) > 0 AND len(nationalities) > 0
