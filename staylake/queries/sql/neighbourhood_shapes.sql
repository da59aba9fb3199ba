-- The first boundary record of each name, with its id.
-- reads: boundary_shapes
SELECT (row_number() OVER (ORDER BY src_order) - 1)::INT AS neighbourhood_id, *
FROM boundary_shapes
WHERE src_order IN (SELECT min(src_order) FROM boundary_shapes GROUP BY neighbourhood)
