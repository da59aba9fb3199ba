-- reads: gold_earnings_summary, city_centers
SELECT id, season, city_name,
       sqrt((latitude - center_latitude) ^ 2 + (longitude - center_longitude) ^ 2)
           AS distance_to_center
FROM gold_earnings_summary LEFT JOIN city_centers USING (city_name)
