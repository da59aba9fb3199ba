-- reads: bronze_listings
SELECT id, quarter, year, city, host_id, last_scraped, price FROM bronze_listings
