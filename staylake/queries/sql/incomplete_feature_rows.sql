-- reads: candidate_features, price_features
SELECT id, season, city_name,
       concat_ws(', ',
                 if(room_type IS NULL, 'room_type', NULL),
                 if(accommodates IS NULL, 'accommodates', NULL),
                 if(bedrooms IS NULL, 'bedrooms', NULL),
                 if(bathrooms IS NULL, 'bathrooms', NULL),
                 if(latitude IS NULL, 'latitude', NULL),
                 if(longitude IS NULL, 'longitude', NULL),
                 if(host_is_superhost IS NULL, 'host_is_superhost', NULL),
                 if(host_identity_verified IS NULL, 'host_identity_verified', NULL),
                 if(distance_to_center IS NULL, 'distance_to_center', NULL),
                 if(price_float IS NULL, 'price_float', NULL)) AS missing
FROM candidate_features ANTI JOIN price_features USING (id, season)
