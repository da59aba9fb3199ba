-- reads: earning_seasons
WITH segments AS (
    SELECT city_name, room_type, neighbourhood, count(DISTINCT id) AS listings,
           list_sort(list(monthly))[ceil(count(*) / 2)::INT] AS median_monthly,
           avg(price_float) AS mean_price, avg(occupancy_rate) AS mean_occupancy
    FROM earning_seasons
    WHERE room_type IS NOT NULL
    GROUP BY city_name, room_type, neighbourhood
)
SELECT city_name, room_type, neighbourhood,
       (row_number() OVER (PARTITION BY city_name, room_type
                           ORDER BY median_monthly DESC, listings DESC, neighbourhood))::INT
           AS position,
       listings, median_monthly, mean_price, mean_occupancy
FROM segments
