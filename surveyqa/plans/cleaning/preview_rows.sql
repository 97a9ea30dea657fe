SELECT row_id, household_id, position FROM (
    SELECT row_id, household_id,
           row_number() OVER (ORDER BY household_id ASC NULLS LAST, row_id) AS position
    FROM submissions
) WHERE position <= 100000
