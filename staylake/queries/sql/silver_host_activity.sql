-- reads: priced_listings, silver_dates
SELECT host_id, date_id, id AS listing_id, host_about, host_picture_url,
       coalesce(host_is_superhost, 'unknown') AS host_is_superhost, host_identity_verified,
       coalesce(host_response_time, 'unknown') AS host_response_time
FROM priced_listings JOIN silver_dates USING (date)
