-- reads: gold_earnings_summary
WITH located AS (
    FROM gold_earnings_summary
    WHERE isfinite(latitude) AND isfinite(longitude) AND price_float IS NOT NULL
), paired AS (
    SELECT a.id, season, b.id AS competitor_id,
           sqrt((a.latitude - b.latitude) * (a.latitude - b.latitude)
                + (a.longitude - b.longitude) * (a.longitude - b.longitude)) AS distance,
           b.price_float AS competitor_price, a.price_float - b.price_float AS price_gap
    FROM located a JOIN located b USING (city_name, season, room_type, accommodates)
    WHERE a.id <> b.id
)
SELECT id, season,
       (row_number() OVER (PARTITION BY id, season ORDER BY distance, competitor_id DESC))::INT
           AS position,
       competitor_id, distance, competitor_price, price_gap
FROM paired
QUALIFY position <= 5
