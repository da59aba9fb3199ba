-- reads: neighbourhood_shapes, boundary_vertices
SELECT neighbourhood_id, polygon_no, ring_no, vertex_no, longitude, latitude,
       6378137 * radians(longitude) AS x,
       if(abs(latitude) < 90, 6378137 * ln(tan(pi() / 4 + radians(latitude) / 2)), NULL) AS y,
       degrees(x / 6378137) AS longitude_back,
       degrees(2 * atan(exp(y / 6378137)) - pi() / 2) AS latitude_back
FROM neighbourhood_shapes JOIN boundary_vertices USING (src_order)
