-- The grid cell of each drawable listing at each zoom level.
-- reads: gold_listings_aggregated
SELECT city_name, zoom::INT AS zoom, latitude, longitude, price_float,
       80 * 2 * pi() * 6378137 / (256 * 2 ^ zoom) AS size,
       floor(6378137 * radians(longitude) / size)::BIGINT AS cell_x,
       floor(6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)) / size)::BIGINT AS cell_y
FROM gold_listings_aggregated, generate_series(0, 17) zooms(zoom)
WHERE longitude IS NOT NULL AND abs(latitude) < 90
