WITH i AS (SELECT household_id, count(DISTINCT submission_uuid) AS n FROM submissions GROUP BY household_id),
r AS (SELECT household_id, count(*) AS n FROM revisits GROUP BY household_id)
SELECT p.row_id, p.lga, p.ward, p.village, p.household_id, p.lat, p.lon,
       coalesce(i.n, 0) AS interviews, coalesce(r.n, 0) AS revisits,
       CASE WHEN r.n > 0 THEN 'revisited' WHEN i.n > 0 THEN 'interviewed' ELSE 'not_reached' END AS status
FROM household_points p
LEFT JOIN i ON p.household_id = i.household_id LEFT JOIN r ON p.household_id = r.household_id
WHERE p.lat IS NOT NULL AND p.lon IS NOT NULL
