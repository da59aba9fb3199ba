-- reads: matched_listings, seasonal_prices
SELECT id, season, price, printf('%s: $%.2f', season, price) AS label
FROM (SELECT DISTINCT id FROM matched_listings) LEFT JOIN seasonal_prices USING (id)
