-- Every area that holds the position, by comparing all forms with all areas.
WITH found AS (
    SELECT s.row_id, list_sort(list(DISTINCT a.lga)) AS lgas, bool_or(lower(regexp_replace(a.lga, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) = lower(regexp_replace(s.lga, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))) AS own
    FROM submissions s JOIN lga_areas a
      ON s.gps_lat BETWEEN a.min_lat AND a.max_lat AND s.gps_lon BETWEEN a.min_lon AND a.max_lon
    GROUP BY s.row_id
)
SELECT row_id, enumerator_id, lga, coalesce(lgas, []) AS found_lgas,
       CASE WHEN gps_lat IS NULL OR gps_lon IS NULL THEN 'no_position' WHEN own THEN 'own'
            WHEN lgas IS NOT NULL THEN 'other' ELSE 'nowhere' END AS place
FROM submissions LEFT JOIN found USING (row_id)
