-- reads: priced_listings, boundary_shapes, boundary_vertices
WITH edges AS (
    SELECT city, src_order, polygon_no, ring_no, longitude AS x1, latitude AS y1,
           coalesce(lead(longitude) OVER ring, first(longitude) OVER ring) AS x2,
           coalesce(lead(latitude) OVER ring, first(latitude) OVER ring) AS y2
    FROM boundary_vertices JOIN boundary_shapes USING (src_order)
    WINDOW ring AS (PARTITION BY src_order, polygon_no, ring_no ORDER BY vertex_no)
), rings_around AS (
    SELECT id, date, src_order, polygon_no, ring_no
    FROM priced_listings JOIN edges USING (city)
    WHERE (y1 > latitude) <> (y2 > latitude)
      AND longitude < x1 + (latitude - y1) * ((x2 - x1) / (y2 - y1))
    GROUP BY ALL
    HAVING count(*) % 2 = 1
), containing AS (
    SELECT id, date, min(src_order) AS src_order
    FROM (SELECT id, date, src_order, polygon_no FROM rings_around
          GROUP BY ALL HAVING max(ring_no) = 1)
    GROUP BY id, date
)
SELECT id, date, src_order, b.neighbourhood AS located_neighbourhood,
       CASE WHEN latitude IS NULL OR longitude IS NULL THEN 'no_point'
            WHEN src_order IS NULL THEN 'outside'
            WHEN b.neighbourhood = l.neighbourhood THEN 'agrees'
            ELSE 'differs' END AS outcome
FROM priced_listings l
LEFT JOIN containing USING (id, date)
LEFT JOIN boundary_shapes b USING (src_order)
