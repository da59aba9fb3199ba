-- The listings on the map of Madrid for four guests and three nights.
-- reads: gold_listings_aggregated
SELECT *
FROM gold_listings_aggregated
WHERE city_name = 'Madrid' AND accommodates = 4 AND 3 BETWEEN minimum_nights AND maximum_nights
