-- reads: earning_seasons
SELECT id, count(*) AS seasons, avg(price_float) AS avg_price,
       avg(occupancy_rate) * 100 AS avg_occupancy_pct,
       min(monthly) AS min_monthly, max(monthly) AS max_monthly,
       min(monthly) * 12 AS min_yearly, max(monthly) * 12 AS max_yearly
FROM earning_seasons
GROUP BY id
