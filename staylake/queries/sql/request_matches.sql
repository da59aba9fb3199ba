-- Every match of every distinct request, ranked and quoted.
-- reads: gold_recommendations
SELECT request_id, page_offset, page_size,
       row_number() OVER (
           PARTITION BY request_id
           ORDER BY if(sort_by = 'price', price_float, NULL) NULLS LAST,
                    if(sort_by = 'rating', review_scores_rating, NULL) DESC NULLS LAST,
                    id DESC, o.season) AS position,
       count(*) OVER (PARTITION BY request_id) AS total_matches,
       id, o.season, price_float, review_scores_rating,
       price_float * nights + price_float * nights * 0.15 AS total_price
FROM (SELECT DISTINCT * FROM search_requests) r
JOIN gold_recommendations o
    ON o.accommodates = r.guests AND nights BETWEEN minimum_nights AND maximum_nights
WHERE coalesce(r.city_name, 'All') IN ('All', o.city_name)
  AND coalesce(r.neighbourhood, 'All') IN ('All', o.neighbourhood)
  AND coalesce(r.season, 'All') IN ('All', o.season)
  AND coalesce(r.room_type, 'All') IN ('All', o.room_type)
  AND coalesce(r.price_range, 'All') IN ('All', o.price_range)
