-- reads: admissible_listings
SELECT *
FROM (SELECT DISTINCT * FROM admissible_listings)
WHERE id IS NOT NULL
QUALIFY count(*) OVER (PARTITION BY id, quarter, year) = 1
