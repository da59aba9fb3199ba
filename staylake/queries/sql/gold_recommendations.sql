-- reads: matched_listings, silver_host_details, silver_host_activity, price_bands
SELECT l.id, name, description, listing_url,
       arg_min(picture_url, l.date_id) OVER listing AS picture_url,
       season, city_name, neighbourhood, room_type, accommodates, bedrooms, bathrooms, latitude,
       longitude, h.host_name, a.host_about, a.host_response_time, a.host_picture_url,
       minimum_nights, maximum_nights, review_scores_rating,
       coalesce(categorized_amenities, arg_min(categorized_amenities, l.date_id) OVER listing)
           AS categorized_amenities,
       price_float, price_range
FROM matched_listings l
LEFT JOIN silver_host_details h ON h.host_id = l.host_id
LEFT JOIN silver_host_activity a
    ON a.host_id = l.host_id AND a.date_id = l.date_id AND a.listing_id = l.id
LEFT JOIN price_bands ON price_float >= lowest AND price_float < below
WINDOW listing AS (PARTITION BY l.id)
QUALIFY season IS NOT NULL AND row_number() OVER (PARTITION BY l.id, season ORDER BY l.date_id) = 1
