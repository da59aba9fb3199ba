-- reads: neighbourhood_shapes, silver_dimensions
SELECT neighbourhood_id, neighbourhood, neighbourhood_group, d.id AS city_id, is_multipolygon,
       len(shape)::INT AS polygons, len(flatten(shape))::INT AS rings,
       len(flatten(flatten(shape)))::INT AS vertices
FROM neighbourhood_shapes
LEFT JOIN silver_dimensions d ON d.dimension = 'city' AND d.value = city
