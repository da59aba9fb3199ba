-- reads: silver_dimensions, matched_listings, gold_recommendations, price_bands
SELECT facet, value, (row_number() OVER (PARTITION BY facet ORDER BY place, value))::INT AS position
FROM (
    SELECT dimension AS facet, value, 0 AS place FROM silver_dimensions
    WHERE dimension <> 'property_type'
    UNION SELECT 'map_room_type', room_type, 0 FROM matched_listings
    UNION SELECT 'accommodates', accommodates::VARCHAR, accommodates FROM matched_listings
    UNION SELECT 'season', season,
                 list_position(['Early Spring', 'Early Summer', 'Early Autumn', 'Early Winter'],
                               season)
          FROM matched_listings
    UNION SELECT 'price_range', price_range, band_rank
          FROM gold_recommendations JOIN price_bands USING (price_range)
)
WHERE value IS NOT NULL
