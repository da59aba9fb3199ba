-- reads: listing_cells
SELECT city_name, zoom, cell_x, cell_y, count(*) AS listings, avg(latitude) AS latitude,
       avg(longitude) AS longitude
FROM listing_cells
GROUP BY ALL
