SELECT row_id, lga, ward, village, lat, lon, household_id, head_name, point_revisit,
       CASE WHEN lower(point_revisit) = 'yes' THEN 'red' ELSE 'blue' END AS color,
       'https://www.google.com/maps/dir/?api=1&destination=' || CASE WHEN lat = floor(lat) THEN CAST(CAST(lat AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(lat AS VARCHAR) END || ',' || CASE WHEN lon = floor(lon) THEN CAST(CAST(lon AS BIGINT) AS VARCHAR) || '.0' ELSE CAST(lon AS VARCHAR) END AS directions_url
FROM household_points WHERE lat IS NOT NULL AND lon IS NOT NULL
