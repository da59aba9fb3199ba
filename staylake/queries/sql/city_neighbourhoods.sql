-- reads: neighbourhood_shapes, priced_listings
SELECT city AS city_name, neighbourhood, neighbourhood_id
FROM neighbourhood_shapes SEMI JOIN priced_listings USING (city)
