-- Every boundary record with its normalised name and, where readable, its coordinates.
WITH outlined AS (
    SELECT *,
           regexp_replace(upper(geometry), '([-+.0-9E]+)\s+([-+.0-9E]+)', '[\1,\2]', 'g') AS paired,
           regexp_replace(regexp_replace(paired, '\[[^\]]*\]', 'v', 'g'), '\s', '', 'g') AS outline,
           regexp_replace(regexp_replace(outline, '\(v(,v)*\)', 'r', 'g'), '\(r(,r)*\)', 'p', 'g')
               AS skeleton,
           translate(regexp_replace(paired, '^[^(]*', ''), '()', '[]') AS nested
    FROM boundaries_raw
)
SELECT src_order, city, nullif(neighbourhood_group, '') AS neighbourhood_group,
       lower(regexp_replace(neighbourhood, '[^\pL0-9[:space:]_''.-]', '', 'g')) AS neighbourhood,
       try_cast(CASE WHEN skeleton = 'POLYGONp' THEN '[' || nested || ']'
                     WHEN regexp_full_match(skeleton, 'MULTIPOLYGON\(p(,p)*\)') THEN nested
                END AS DOUBLE[][][][]) AS shape,
       if(shape IS NULL, NULL, skeleton LIKE 'MULTI%') AS is_multipolygon
FROM outlined
