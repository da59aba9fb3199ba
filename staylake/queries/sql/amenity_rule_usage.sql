-- reads: categorize_amenities
WITH hits AS (
    SELECT priority, copies, t.category <> r.category AS elsewhere,
           priority = min(priority) OVER (PARTITION BY token) AS wins
    FROM (SELECT token, category, count(*) AS copies FROM categorize_amenities GROUP BY ALL) t
    JOIN amenity_rules r ON contains(token, lower(keyword))
)
SELECT priority, category, keyword, coalesce(sum(copies), 0)::BIGINT AS "matched",
       coalesce(sum(copies) FILTER (wins), 0)::BIGINT AS won,
       coalesce(sum(copies) FILTER (elsewhere), 0)::BIGINT AS diverted,
       CASE WHEN "matched" = 0 THEN 'unused' WHEN won = 0 THEN 'hidden' ELSE 'active' END AS status
FROM amenity_rules LEFT JOIN hits USING (priority)
GROUP BY priority, category, keyword
