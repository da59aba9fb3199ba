-- reads: gold_earnings_summary
SELECT city_name, room_type, season, count(*) AS listings, avg(price_float) AS mean_price,
       mean_price / nullif(any_value(yearly_mean), 0) AS price_index,
       sum(unavailable_days) / nullif(sum(unavailable_days) + sum(available_days), 0) AS occupancy
FROM (SELECT *, avg(price_float) OVER (PARTITION BY city_name, room_type) AS yearly_mean
      FROM gold_earnings_summary WHERE room_type IS NOT NULL)
GROUP BY city_name, room_type, season
