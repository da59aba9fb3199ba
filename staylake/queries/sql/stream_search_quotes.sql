-- reads: request_matches
SELECT request_id, coalesce(total_matches, 0) AS total_matches, id, season, price_float, total_price
FROM (SELECT DISTINCT request_id FROM search_requests)
LEFT JOIN (SELECT * FROM request_matches WHERE position = 1) USING (request_id)
