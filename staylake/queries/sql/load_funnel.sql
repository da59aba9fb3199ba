-- reads: admissible_listings, bronze_listings, priced_listings, matched_listings
WITH reached AS (
    SELECT city, year, quarter, 1 AS stage FROM listings_raw
    UNION ALL SELECT city, year, quarter, 2 FROM admissible_listings
    UNION ALL SELECT city, year, quarter, 3 FROM (SELECT DISTINCT * FROM admissible_listings)
    UNION ALL SELECT city, year, quarter, 4 FROM bronze_listings
    UNION ALL SELECT city, year, quarter, 5 FROM priced_listings
    UNION ALL SELECT city, year, quarter, 6
              FROM priced_listings SEMI JOIN matched_listings USING (id, date)
)
SELECT city, year, quarter, count(*) FILTER (stage = 1) AS raw_rows,
       count(*) FILTER (stage = 1) - count(*) FILTER (stage = 2) AS blocked_rows,
       count(*) FILTER (stage = 2) - count(*) FILTER (stage = 3) AS repeated_rows,
       count(*) FILTER (stage = 3) - count(*) FILTER (stage = 4) AS rejected_rows,
       count(*) FILTER (stage = 4) - count(*) FILTER (stage = 5) AS unpriced_rows,
       count(*) FILTER (stage = 5) - count(*) FILTER (stage = 6) AS unmatched_rows,
       count(*) FILTER (stage = 6) AS loaded_rows
FROM reached
GROUP BY city, year, quarter
