-- reads: matched_listings, availability_by_season
SELECT id, neighbourhood_id, neighbourhood, city_name, season, property_type, room_type,
       accommodates, bedrooms, bathrooms, latitude, longitude,
       CASE l.host_is_superhost WHEN 't' THEN 1 WHEN 'f' THEN 0 WHEN 'unknown' THEN 2 END
           AS host_is_superhost,
       CASE l.host_identity_verified WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS host_identity_verified,
       host_response_time, review_missing, review_scores_rating, categorized_amenities,
       coalesce(unavailable_days, 0) AS unavailable_days,
       coalesce(available_days, 0) AS available_days, price_float
FROM matched_listings l LEFT JOIN availability_by_season USING (id, season)
WHERE host_id IS NOT NULL AND season IS NOT NULL AND l.host_identity_verified IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id, season ORDER BY date_id) = 1
