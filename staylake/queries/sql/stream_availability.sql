SELECT listing_id AS id, season, count(*) AS calendar_rows,
       try_cast(trunc(coalesce(avg(date) FILTER (available = 'f'), 0)) AS INT) AS unavailable_days,
       try_cast(trunc(coalesce(avg(date) FILTER (available = 't'), 0)) AS INT) AS available_days,
       round_even(unavailable_days / nullif(unavailable_days::BIGINT + available_days, 0) * 100, 0)
           / 100 AS occupancy_rate
FROM calendar_raw
WHERE season IS NOT NULL
GROUP BY listing_id, season
