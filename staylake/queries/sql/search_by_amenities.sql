-- reads: gold_recommendations
WITH offers AS (
    SELECT *, price_float * 5 + price_float * 5 * 0.15 AS total_price,
           array_to_string(json_extract_string(categorized_amenities, '$.*[*]'), ',') AS tokens
    FROM gold_recommendations
)
SELECT city_name, season,
       row_number() OVER (PARTITION BY city_name, season
                          ORDER BY review_scores_rating DESC NULLS LAST, id DESC) AS position,
       id, neighbourhood, bedrooms, review_scores_rating, total_price
FROM offers
WHERE contains(tokens, 'wireless') AND contains(tokens, 'terrace') AND bedrooms >= 2
  AND 5 BETWEEN minimum_nights AND maximum_nights AND total_price <= 1000
