SELECT count(*) AS points, CAST(sum(CAST(lat AS DECIMAL(38,15))) AS DOUBLE) / count(lat) AS center_lat, CAST(sum(CAST(lon AS DECIMAL(38,15))) AS DOUBLE) / count(lon) AS center_lon
FROM household_points WHERE lga = (SELECT lga FROM household_points WHERE lga IS NOT NULL GROUP BY lga ORDER BY count(*) DESC, lga LIMIT 1)
