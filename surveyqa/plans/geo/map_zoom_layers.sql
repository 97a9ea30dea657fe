-- Every zoom from the households themselves.
SELECT CAST(z AS INTEGER) AS zoom, CAST(floor(lat / 90 * pow(2, z)) AS BIGINT) AS cell_lat,
       CAST(floor(lon / 90 * pow(2, z)) AS BIGINT) AS cell_lon, count(*) AS points,
       count(*) FILTER (WHERE lower(point_revisit) = 'yes') AS needs_revisit,
       CAST(sum(CAST(lat AS DECIMAL(38,15))) AS DOUBLE) / count(*) AS center_lat,
       CAST(sum(CAST(lon AS DECIMAL(38,15))) AS DOUBLE) / count(*) AS center_lon
FROM household_points, range(0, 19) AS zooms(z)
WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
GROUP BY ALL
