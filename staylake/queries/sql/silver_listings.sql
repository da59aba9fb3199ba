-- reads: matched_listings, silver_dimensions
SELECT l.id, name, description, listing_url, picture_url, latitude, longitude, accommodates,
       bedrooms, bathrooms, minimum_nights, maximum_nights, season, review_missing,
       review_scores_rating, categorized_amenities, host_id, price_float, p.id AS property_id,
       r.id AS room_type_id, c.id AS city_id, neighbourhood_id, date_id
FROM matched_listings l
JOIN silver_dimensions p
    ON p.dimension = 'property_type' AND p.value IS NOT DISTINCT FROM property_type
JOIN silver_dimensions r ON r.dimension = 'room_type' AND r.value IS NOT DISTINCT FROM room_type
JOIN silver_dimensions c ON c.dimension = 'city' AND c.value = city
