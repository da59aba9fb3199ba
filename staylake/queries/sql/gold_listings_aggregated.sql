-- reads: matched_listings, seasonal_prices
SELECT id,
       arg_min(neighbourhood_id, date_id) AS neighbourhood_id,
       arg_min(neighbourhood, date_id) AS neighbourhood,
       arg_min(city_name, date_id) AS city_name,
       arg_min(property_type, date_id) AS property_type,
       arg_min(room_type, date_id) AS room_type,
       round_even(avg(accommodates), 0)::INT AS accommodates,
       round_even(avg(bedrooms), 0)::INT AS bedrooms,
       round_even(avg(bathrooms), 0)::INT AS bathrooms,
       round_even(avg(minimum_nights), 0)::INT AS minimum_nights,
       round_even(avg(maximum_nights), 0)::INT AS maximum_nights,
       arg_min(listing_url, date_id) AS listing_url,
       arg_min(picture_url, date_id) AS picture_url,
       avg(latitude) AS latitude,
       avg(longitude) AS longitude,
       round_even(avg(review_missing), 0)::INT AS review_missing,
       avg(review_scores_rating) AS review_scores_rating,
       arg_min(categorized_amenities, date_id) AS categorized_amenities,
       avg(price_float) AS price_float,
       (SELECT to_json(map_from_entries(list((season, price) ORDER BY season)))::VARCHAR
        FROM seasonal_prices s WHERE s.id = l.id) AS seasonal_prices
FROM matched_listings l
GROUP BY id
