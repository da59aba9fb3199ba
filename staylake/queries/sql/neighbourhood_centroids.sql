-- reads: gold_earnings_summary, city_centers
SELECT m.*, sqrt((latitude - center_latitude) ^ 2 + (longitude - center_longitude) ^ 2)
                AS distance_to_center
FROM (SELECT city_name, neighbourhood, avg(latitude) AS latitude, avg(longitude) AS longitude
      FROM gold_earnings_summary GROUP BY ALL) m
LEFT JOIN city_centers USING (city_name)
