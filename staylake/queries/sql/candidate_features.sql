-- The features of the listings that are no outliers, missing values included.
-- reads: gold_earnings_summary, distance_to_center, outlier_listings
SELECT id, season, city_name, room_type, neighbourhood_id, accommodates, bedrooms, bathrooms,
       latitude, longitude, host_is_superhost, host_identity_verified, d.distance_to_center,
       price_float
FROM gold_earnings_summary
JOIN distance_to_center d USING (id, season, city_name)
JOIN outlier_listings USING (id, season)
WHERE NOT listing_outlier
