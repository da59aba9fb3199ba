-- reads: gold_listings_aggregated
SELECT neighbourhood_id, category, count(*) AS listings, count(*) FILTER (offered) AS with_category,
       with_category / listings AS share, avg(price_float) FILTER (offered) AS mean_price_with,
       avg(price_float) FILTER (NOT offered) AS mean_price_without
FROM (SELECT *, coalesce(category IN json_keys(categorized_amenities), false) AS offered
      FROM gold_listings_aggregated, (SELECT DISTINCT category FROM amenity_rules))
GROUP BY neighbourhood_id, category
