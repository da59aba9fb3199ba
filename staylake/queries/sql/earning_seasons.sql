-- The mart rows with a price and a calendar, and what they earn in a month.
-- reads: gold_earnings_summary, availability_by_season
SELECT id, city_name, room_type, neighbourhood, price_float, occupancy_rate,
       round_even(price_float * (occupancy_rate * 30) * 0.90 * 100, 0) / 100 AS monthly
FROM gold_earnings_summary JOIN availability_by_season USING (id, season)
WHERE price_float IS NOT NULL AND occupancy_rate IS NOT NULL
