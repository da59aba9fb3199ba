-- reads: bronze_listings
SELECT id, quarter, year, city, host_id, last_scraped, name, price, review_scores_rating
FROM bronze_listings
