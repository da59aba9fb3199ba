-- reads: priced_listings
WITH quartiles AS (
    SELECT prices[ceil(0.25 * n)::INT] AS q1, prices[ceil(0.5 * n)::INT] AS q2,
           prices[ceil(0.75 * n)::INT] AS q3
    FROM (SELECT list_sort(list(parsed_price)) AS prices, count(parsed_price) AS n
          FROM priced_listings)
), judged AS (
    SELECT *, 1.5 * (q3 - q1) AS reach,
           coalesce(parsed_price NOT BETWEEN q1 - reach AND q3 + reach, false) AS replaced
    FROM priced_listings, quartiles
)
SELECT id, quarter, year, parsed_price, if(replaced, q2, parsed_price) AS price_float, replaced
FROM judged
