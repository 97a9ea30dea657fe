SELECT CAST(floor(lat / CAST(0.01 AS DOUBLE)) AS BIGINT) AS cell_lat,
       CAST(floor(lon / CAST(0.01 AS DOUBLE)) AS BIGINT) AS cell_lon,
       count(*) AS points, CAST(sum(CAST(lat AS DECIMAL(38,15))) AS DOUBLE) / count(lat) AS center_lat, CAST(sum(CAST(lon AS DECIMAL(38,15))) AS DOUBLE) / count(lon) AS center_lon
FROM household_points WHERE lat IS NOT NULL AND lon IS NOT NULL
GROUP BY 1, 2
