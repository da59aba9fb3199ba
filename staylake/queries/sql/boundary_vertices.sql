-- Every vertex of every readable boundary record.
-- reads: boundary_shapes
WITH polygons AS (
    SELECT src_order, generate_subscripts(shape, 1)::INT AS polygon_no, unnest(shape) AS rings
    FROM boundary_shapes
), rings AS (
    SELECT src_order, polygon_no, generate_subscripts(rings, 1)::INT AS ring_no,
           unnest(rings) AS ring
    FROM polygons
)
SELECT src_order, polygon_no, ring_no, generate_subscripts(ring, 1)::INT AS vertex_no,
       unnest(ring)[1] AS longitude, unnest(ring)[2] AS latitude
FROM rings
