-- reads: gold_recommendations
WITH entries AS (
    SELECT id, season,
           unnest(map_entries(categorized_amenities::JSON::MAP(VARCHAR, VARCHAR[]))) AS entry
    FROM gold_recommendations
)
SELECT id, season, entry.key AS category, coalesce(len(entry.value), 0)::INT AS item_count,
       array_to_string(entry.value, ', ') AS items
FROM gold_recommendations LEFT JOIN entries USING (id, season)
