-- reads: gold_recommendations
SELECT row_number() OVER (ORDER BY review_scores_rating DESC NULLS LAST, id DESC, season)
           AS position,
       count(*) OVER () AS total_matches,
       id, season, name, neighbourhood, host_name, review_scores_rating, price_float,
       price_float * 3 AS base_price, base_price * 0.15 AS service_fee,
       base_price + service_fee AS total_price
FROM gold_recommendations
WHERE accommodates = 2 AND 3 BETWEEN minimum_nights AND maximum_nights
QUALIFY position BETWEEN 11 AND 20
