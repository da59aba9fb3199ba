-- The price map without its thinned shapes, which SQL cannot state.
-- reads: map_matches, neighbourhood_shapes, price_bands
SELECT neighbourhood_id, neighbourhood, coalesce(listings, 0) AS listings, mean_price, price_range
FROM neighbourhood_shapes
LEFT JOIN (SELECT neighbourhood_id, count(*) AS listings, avg(price_float) AS mean_price
           FROM map_matches GROUP BY ALL) USING (neighbourhood_id)
LEFT JOIN price_bands ON mean_price + 1e-9 >= lowest AND mean_price + 1e-9 < below
