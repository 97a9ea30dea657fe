-- A row is flagged when another row has the same id; missing ids are one value.
SELECT row_id, household_id,
       count(*) OVER (PARTITION BY household_id) > 1 AS is_duplicate
FROM submissions
