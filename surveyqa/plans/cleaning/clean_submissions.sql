SELECT row_id, household_id, lga, village,
       coalesce(lga, '') || ' ' || coalesce(village, '') AS village_label,
       count(*) OVER (PARTITION BY household_id) > 1 AS is_duplicate
FROM submissions
