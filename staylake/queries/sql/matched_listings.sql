-- The cleaned snapshots that have a neighbourhood, with names and keys side by side.
-- reads: clean_listings, neighbourhood_shapes, silver_dates
SELECT c.*, c.city AS city_name, neighbourhood_id, date_id
FROM clean_listings c
JOIN neighbourhood_shapes USING (neighbourhood, city)
JOIN silver_dates USING (date)
