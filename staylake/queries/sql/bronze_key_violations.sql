-- reads: admissible_listings
SELECT id, quarter, year, sum(copies)::BIGINT AS row_count, count(*) AS versions,
       count(DISTINCT city) AS cities,
       CASE WHEN id IS NULL THEN 'null_key' WHEN count(*) > 1 THEN 'conflict' ELSE 'repeat' END
           AS problem
FROM (SELECT *, count(*) AS copies FROM admissible_listings GROUP BY ALL)
GROUP BY id, quarter, year
HAVING id IS NULL OR sum(copies) > 1
