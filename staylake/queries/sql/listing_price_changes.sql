-- reads: matched_listings
SELECT id, date_id, price_float, lag(date_id) OVER history AS previous_date_id,
       lag(price_float) OVER history AS previous_price,
       price_float - previous_price AS price_change,
       price_change / nullif(previous_price, 0) AS change_ratio
FROM matched_listings
WHERE price_float IS NOT NULL
WINDOW history AS (PARTITION BY id ORDER BY date_id)
