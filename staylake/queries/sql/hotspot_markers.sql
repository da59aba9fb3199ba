-- reads: map_matches
SELECT id, neighbourhood, property_type, bedrooms, bathrooms, listing_url, picture_url, latitude,
       longitude, price_float, m.seasonal_prices,
       round_even(price_float * 3 * 100, 0) / 100 AS total_price,
       avg(latitude) OVER () AS map_latitude, avg(longitude) OVER () AS map_longitude
FROM map_matches m
