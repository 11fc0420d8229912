-- Names first seen per thousand seq values, and all names seen so far.
WITH firsts AS (SELECT name, min(seq) AS seq FROM score_records GROUP BY name),
blocks AS (SELECT CAST(floor(seq / 1000) AS BIGINT) AS block, count(*) AS new_names FROM firsts GROUP BY 1)
SELECT block, new_names, CAST(sum(new_names) OVER (ORDER BY block) AS BIGINT) AS names_held FROM blocks
