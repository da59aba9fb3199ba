-- reads: listing_cells
WITH RECURSIVE dense AS (
    SELECT row_number() OVER (ORDER BY city_name, cell_x, cell_y) AS cell, city_name, cell_x, cell_y
    FROM listing_cells
    WHERE zoom = 14
    GROUP BY city_name, cell_x, cell_y
    HAVING count(*) >= 3
), touching AS (
    SELECT a.cell AS here, b.cell AS there
    FROM dense a JOIN dense b USING (city_name)
    WHERE abs(a.cell_x - b.cell_x) <= 1 AND abs(a.cell_y - b.cell_y) <= 1
), reached(origin, cell) AS (
    SELECT here, here FROM touching GROUP BY here HAVING min(there) = here
    UNION
    SELECT origin, there FROM reached JOIN touching ON here = cell
), regions AS (
    SELECT cell, min(origin) AS origin FROM reached GROUP BY cell
)
SELECT city_name, arg_min(cell_x, cell) AS cell_x, arg_min(cell_y, cell) AS cell_y,
       count(DISTINCT cell) AS cells, count(*) AS listings, avg(latitude) AS latitude,
       avg(longitude) AS longitude, avg(price_float) AS mean_price
FROM listing_cells JOIN dense USING (city_name, cell_x, cell_y) JOIN regions USING (cell)
WHERE zoom = 14
GROUP BY city_name, origin
