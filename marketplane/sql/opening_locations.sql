-- Coordinates and metro code of each post's first listed location.
WITH f AS (
    SELECT uid, json_extract_string(locations, '$[0][0]') AS location_kind,
           TRY_CAST(json_extract(locations, '$[0][1]') AS BIGINT) AS location_id
    FROM openings WHERE locations IS NOT NULL AND trim(locations) <> '' AND locations <> '[]'
)
SELECT f.uid, f.location_kind, f.location_id, p.latitude, p.longitude,
       CASE WHEN f.location_kind = 'POSTAL_CODE' THEN c.metro_code END AS metro_code
FROM f
LEFT JOIN places p ON p.kind = f.location_kind AND p.id = f.location_id AND f.location_kind IN ('POSTAL_CODE', 'AREA', 'CITY')
LEFT JOIN places c ON c.kind = 'CITY' AND c.id = p.city_id AND f.location_kind = 'POSTAL_CODE'
