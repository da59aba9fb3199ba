-- reads: priced_listings
SELECT id, date,
       CASE quarter WHEN 'Q1' THEN 'Early Spring' WHEN 'Q2' THEN 'Early Summer'
                    WHEN 'Q3' THEN 'Early Autumn' WHEN 'Q4' THEN 'Early Winter' END AS season,
       regexp_replace(trim(name, ' '), '[^\pL0-9[:space:]_''.-]', '', 'g') AS name,
       regexp_replace(trim(description, ' '), '[^\pL0-9[:space:]_''.-]', '', 'g') AS description,
       neighbourhood,
       if(regexp_full_match(host_since, '\d{4}-\d{2}-\d{2}') AND host_since NOT LIKE '0000%',
          try_cast(host_since AS DATE), NULL) AS host_since,
       coalesce(host_response_time, 'unknown') AS host_response_time,
       coalesce(host_is_superhost, 'unknown') AS host_is_superhost,
       (review_scores_rating IS NULL)::INT AS review_missing
FROM priced_listings
