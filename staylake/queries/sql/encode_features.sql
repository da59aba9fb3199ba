-- reads: price_features
WITH held AS (
    SELECT id, season, unnest(['city_name', 'room_type', 'season']) AS feature,
           unnest([city_name, room_type, season]) AS value
    FROM price_features
), levels AS (
    SELECT feature, value AS level
    FROM (SELECT DISTINCT feature, value FROM held)
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY value) > 1
)
SELECT id, season,
       coalesce(string_agg((value = level)::INT, '' ORDER BY feature, level), '') AS indicators,
       coalesce(string_agg(feature || '_' || level, '|' ORDER BY feature)
                    FILTER (value = level), '') AS active
FROM held LEFT JOIN levels USING (feature)
GROUP BY id, season
