-- reads: priced_listings
SELECT (row_number() OVER (ORDER BY year, quarter) - 1)::INT AS date_id, date
FROM (SELECT DISTINCT year, quarter, date FROM priced_listings)
