-- reads: city_neighbourhoods, neighbourhood_centroids, occupancy_features
SELECT scenario_id, season,
       CASE WHEN neighbourhood_id IS NULL THEN 'unknown_neighbourhood'
            WHEN c.distance_to_center IS NULL THEN 'no_location'
            WHEN city_name IN (SELECT city_name FROM occupancy_features)
                 AND room_type IN (SELECT room_type FROM occupancy_features)
                 AND season IN (SELECT season FROM occupancy_features) THEN 'ok'
            ELSE 'unseen_level' END AS status,
       city_name, room_type, neighbourhood_id, accommodates, bedrooms, bathrooms, latitude,
       longitude, host_is_superhost, host_identity_verified, c.distance_to_center
FROM (SELECT *, unnest(['Early Spring', 'Early Summer', 'Early Autumn', 'Early Winter']) AS season
      FROM host_scenarios)
LEFT JOIN city_neighbourhoods USING (city_name, neighbourhood)
LEFT JOIN neighbourhood_centroids c USING (city_name, neighbourhood)
