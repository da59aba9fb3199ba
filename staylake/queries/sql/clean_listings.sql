-- reads: priced_listings, parse_listing_fields, impute_rooms, replace_price_outliers
-- reads: categorize_amenities
WITH lists AS (
    SELECT id, quarter, year, category, list(token ORDER BY token) AS tokens
    FROM categorize_amenities
    WHERE category <> 'Other'
    GROUP BY ALL
), amenity_maps AS (
    SELECT id, quarter, year,
           to_json(map_from_entries(list((category, tokens) ORDER BY category)))::VARCHAR AS as_json
    FROM lists
    GROUP BY ALL
)
SELECT id, f.name, f.description, listing_url, picture_url, latitude, longitude, property_type,
       room_type, try_cast(p.accommodates AS INT) AS accommodates, r.bedrooms, r.bathrooms,
       try_cast(minimum_nights AS INT) AS minimum_nights,
       try_cast(maximum_nights AS INT) AS maximum_nights,
       city, f.neighbourhood, season, review_missing, review_scores_rating,
       as_json AS categorized_amenities, host_id, host_name, host_about, f.host_since,
       f.host_response_time, f.host_is_superhost, host_identity_verified, host_picture_url, date,
       price_float
FROM priced_listings p
JOIN parse_listing_fields f USING (id, date)
JOIN impute_rooms r USING (id, quarter, year)
JOIN replace_price_outliers USING (id, quarter, year)
LEFT JOIN amenity_maps USING (id, quarter, year)
