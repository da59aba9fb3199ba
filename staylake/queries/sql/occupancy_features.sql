-- reads: price_features, availability_by_season
SELECT p.*, occupancy_rate
FROM price_features p JOIN availability_by_season USING (id, season)
WHERE occupancy_rate IS NOT NULL
