-- reads: categorize_amenities
SELECT token, count(*) AS occurrences, count(DISTINCT id) AS listings,
       row_number() OVER (ORDER BY count(DISTINCT id) DESC, count(*) DESC, token) AS position
FROM categorize_amenities
WHERE category = 'Other'
GROUP BY token
