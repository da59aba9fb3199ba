-- reads: priced_listings
WITH lists AS (
    SELECT id, quarter, year,
           string_split(regexp_replace(amenities, '\\(u[[:xdigit:]]{4}|/)', '', 'g'), ',') AS pieces
    FROM priced_listings
), tokens AS (
    SELECT id, quarter, year, generate_subscripts(pieces, 1)::INT AS position,
           lower(regexp_replace(
               translate(replace(translate(unnest(pieces), '"''', ''), '  ', ' '), '[]\', ''),
               '^[\pZ[:space:]\x{85}]+|[\pZ[:space:]\x{85}]+$', '', 'g')) AS token
    FROM lists
), winners AS (
    SELECT token, arg_min(category, priority) AS category
    FROM (SELECT DISTINCT token FROM tokens) JOIN amenity_rules ON contains(token, lower(keyword))
    GROUP BY token
)
SELECT id, quarter, year, position, token, coalesce(category, 'Other') AS category
FROM tokens LEFT JOIN winners USING (token)
WHERE token <> ''
