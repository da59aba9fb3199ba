SELECT listing_id AS id, season, CASE available WHEN 't' THEN 1 WHEN 'f' THEN 0 END AS available,
       date AS count
FROM calendar_raw
