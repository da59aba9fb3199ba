-- reads: gold_recommendations
WITH rated AS (
    SELECT id, season, city_name, neighbourhood, room_type, accommodates, price_float,
           review_scores_rating
    FROM gold_recommendations
    WHERE price_float > 0 AND review_scores_rating IS NOT NULL AND room_type IS NOT NULL
      AND accommodates IS NOT NULL
)
SELECT o.*, b.id IS NULL AS best_value, b.id AS better_id, o.price_float - b.price_float AS saving
FROM rated o
LEFT JOIN rated b
    ON b.city_name = o.city_name AND b.season = o.season AND b.room_type = o.room_type
   AND b.accommodates = o.accommodates
   AND b.price_float <= o.price_float AND b.review_scores_rating >= o.review_scores_rating
   AND (b.price_float < o.price_float OR b.review_scores_rating > o.review_scores_rating)
QUALIFY row_number() OVER (
    PARTITION BY o.id, o.season ORDER BY b.price_float, b.review_scores_rating DESC, b.id DESC) = 1
