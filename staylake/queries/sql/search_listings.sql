-- reads: gold_recommendations
SELECT row_number() OVER (ORDER BY price_float, id DESC, season) AS position,
       count(*) OVER () AS total_matches,
       id, season, name, neighbourhood, host_name, review_scores_rating, price_float,
       price_float * 3 AS base_price, base_price * 0.15 AS service_fee,
       base_price + service_fee AS total_price
FROM gold_recommendations
WHERE city_name = 'Madrid' AND room_type = 'Entire home/apt'
  AND price_range = 'Moderate ($100-$200)' AND accommodates = 4
  AND 3 BETWEEN minimum_nights AND maximum_nights
