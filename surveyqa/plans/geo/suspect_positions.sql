WITH c AS (
    SELECT lga, CAST(sum(CAST(lat AS DECIMAL(38,15))) AS DOUBLE) / count(lat) AS clat, CAST(sum(CAST(lon AS DECIMAL(38,15))) AS DOUBLE) / count(lon) AS clon FROM household_points
    WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0) AND lga IS NOT NULL
    GROUP BY lga
),
r AS (
    SELECT p.row_id, p.lga, p.ward, p.lat, p.lon,
           CASE WHEN p.lat IS NULL OR p.lon IS NULL THEN 'missing'
                WHEN p.lat = 0 AND p.lon = 0 THEN 'zero'
                WHEN abs(p.lon - c.clat) + abs(p.lat - c.clon) < abs(p.lat - c.clat) + abs(p.lon - c.clon) THEN 'swapped'
           END AS reason
    FROM household_points p LEFT JOIN c ON p.lga = c.lga
)
SELECT row_id, lga, ward, lat, lon, reason FROM r WHERE reason IS NOT NULL
