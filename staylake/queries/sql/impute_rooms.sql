-- reads: priced_listings
WITH medians AS (
    SELECT accommodates,
           list_sort(list(bedrooms))[ceil(count(bedrooms) / 2)::INT] AS usual_bedrooms,
           list_sort(list(bathrooms))[ceil(count(bathrooms) / 2)::INT] AS usual_bathrooms
    FROM priced_listings
    GROUP BY accommodates
)
SELECT id, quarter, year, accommodates,
       try_cast(trunc(coalesce(p.bedrooms, usual_bedrooms)) AS INT) AS bedrooms,
       try_cast(trunc(coalesce(p.bathrooms, usual_bathrooms)) AS INT) AS bathrooms,
       p.bedrooms IS NULL AND usual_bedrooms IS NOT NULL AS bedrooms_imputed,
       p.bathrooms IS NULL AND usual_bathrooms IS NOT NULL AS bathrooms_imputed
FROM priced_listings p LEFT JOIN medians USING (accommodates)
