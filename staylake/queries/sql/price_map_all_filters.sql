-- reads: gold_listings_aggregated
WITH asked AS (
    SELECT *, unnest(list_distinct([room_type, 'All'])) AS asked_room_type
    FROM gold_listings_aggregated
    WHERE accommodates BETWEEN 1 AND 50
)
SELECT neighbourhood_id, asked_room_type AS room_type, accommodates AS guests, stay::INT AS nights,
       count(*) AS listings, avg(price_float) AS mean_price
FROM asked JOIN generate_series(1, 50) stays(stay) ON stay BETWEEN minimum_nights AND maximum_nights
GROUP BY ALL
