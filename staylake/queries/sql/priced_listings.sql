-- The bronze rows with a price text, with the numbers and names in their text columns read.
-- reads: bronze_listings
SELECT * EXCLUDE (neighbourhood, bathrooms),
       quarter || '_' || year AS date,
       lower(regexp_replace(neighbourhood_cleansed, '[^\pL0-9[:space:]_''.-]', '', 'g'))
           AS neighbourhood,
       try_cast(regexp_extract(bathrooms_text, '[0-9]+') AS DOUBLE) AS bathrooms,
       trim(translate(price, '$,', ''), ' ') AS amount,
       if(regexp_full_match(amount, '-?[0-9]+(\.[0-9]+)?') AND isfinite(try_cast(amount AS DOUBLE)),
          try_cast(amount AS DOUBLE), NULL) AS parsed_price
FROM bronze_listings
WHERE price IS NOT NULL
