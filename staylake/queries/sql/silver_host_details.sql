-- reads: priced_listings, parse_listing_fields
SELECT host_id, host_name, f.host_since
FROM priced_listings JOIN parse_listing_fields f USING (id, date)
WHERE host_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY year, quarter, id) = 1
