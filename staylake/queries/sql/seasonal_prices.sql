-- Each listing's oldest price in each season.
-- reads: matched_listings
SELECT id, season, arg_min(price_float, date_id) AS price
FROM matched_listings
WHERE season IS NOT NULL AND price_float IS NOT NULL
GROUP BY id, season
