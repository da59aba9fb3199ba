-- reads: clean_listings, matched_listings, boundary_shapes
SELECT id, date, city, neighbourhood,
       CASE WHEN neighbourhood IS NULL THEN 'no_name'
            WHEN (neighbourhood, city) IN (SELECT (neighbourhood, city) FROM boundary_shapes)
                THEN 'name_taken'
            WHEN neighbourhood IN (SELECT neighbourhood FROM boundary_shapes) THEN 'other_city'
            ELSE 'unknown_name' END AS reason
FROM clean_listings ANTI JOIN matched_listings USING (id, date)
