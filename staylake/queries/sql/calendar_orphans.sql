-- reads: bronze_listings, priced_listings, matched_listings
SELECT listing_id, count(*) AS calendar_rows, count(DISTINCT season) AS seasons,
       CASE WHEN listing_id IN (SELECT id FROM priced_listings) THEN 'no_boundary'
            WHEN listing_id IN (SELECT id FROM bronze_listings) THEN 'no_price'
            WHEN listing_id IN (SELECT id FROM listings_raw) THEN 'not_loaded'
            ELSE 'not_delivered' END AS reason
FROM calendar_raw
WHERE listing_id NOT IN (SELECT id FROM matched_listings)
GROUP BY listing_id
