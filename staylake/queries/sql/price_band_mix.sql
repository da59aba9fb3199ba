-- reads: gold_recommendations, price_bands
SELECT city_name, season, b.price_range, band_rank,
       count(*) FILTER (o.price_range = b.price_range) AS listings, listings / count(*) AS share,
       avg(review_scores_rating) FILTER (o.price_range = b.price_range) AS mean_rating
FROM gold_recommendations o, price_bands b
WHERE o.price_range IS NOT NULL
GROUP BY city_name, season, b.price_range, band_rank
