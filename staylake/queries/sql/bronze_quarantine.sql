-- reads: admissible_listings
SELECT id, quarter, year, city, host_id, last_scraped, price, copies,
       if(id IS NULL, 'null_key', 'conflict') AS reason
FROM (SELECT *, count(*) AS copies FROM admissible_listings GROUP BY ALL)
QUALIFY id IS NULL OR count(*) OVER (PARTITION BY id, quarter, year) > 1
