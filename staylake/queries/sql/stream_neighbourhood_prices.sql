-- reads: admissible_listings
WITH offers AS (
    SELECT DISTINCT id, city, year, quarter,
           lower(regexp_replace(neighbourhood_cleansed, '[^\pL0-9[:space:]_''.-]', '', 'g'))
               AS neighbourhood,
           try_cast(translate(price, '$,', '') AS DOUBLE) AS asked
    FROM admissible_listings
    WHERE regexp_full_match(translate(price, '$,', ''), ' *-?[0-9]+(\.[0-9]+)? *')
)
SELECT city, neighbourhood, year, quarter, count(*) AS offers, avg(asked) AS mean_price,
       min(asked) AS min_price, max(asked) AS max_price
FROM offers
WHERE id IS NOT NULL AND neighbourhood IS NOT NULL AND isfinite(asked)
GROUP BY ALL
