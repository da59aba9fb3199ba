-- reads: occupancy_features
SELECT count(*) FILTER (occupancy_rate <= 0.05) AS low_rows,
       count(*) FILTER (occupancy_rate > 0.05) AS high_rows,
       low_rows / nullif(high_rows, 0) AS balance,
       avg(occupancy_rate) AS mean_occupancy, avg(price_float) AS mean_price
FROM occupancy_features
