-- reads: priced_listings
SELECT dimension,
       (row_number() OVER (PARTITION BY dimension ORDER BY value NULLS LAST) - 1)::INT AS id, value
FROM (
    SELECT 'city' AS dimension, city AS value FROM priced_listings
    UNION SELECT 'property_type', property_type FROM priced_listings
    UNION SELECT 'room_type', room_type FROM priced_listings
)
