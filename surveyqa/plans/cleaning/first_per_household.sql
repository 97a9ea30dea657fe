SELECT row_id, household_id FROM (
    SELECT row_id, household_id, row_number() OVER (PARTITION BY household_id ORDER BY row_id) AS rn
    FROM submissions
) WHERE rn = 1
