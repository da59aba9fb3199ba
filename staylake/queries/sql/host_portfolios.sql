-- reads: matched_listings, silver_host_details
SELECT host_id, date_id, h.host_name, count(*) AS listings, count(DISTINCT city) AS cities,
       count(DISTINCT neighbourhood_id) AS neighbourhoods, avg(price_float) AS mean_price,
       count(*) FILTER (host_is_superhost = 't') AS superhost_listings,
       count(*) / sum(count(*)) OVER (PARTITION BY date_id) AS market_share
FROM matched_listings LEFT JOIN silver_host_details h USING (host_id)
GROUP BY host_id, date_id, h.host_name
QUALIFY host_id IS NOT NULL
