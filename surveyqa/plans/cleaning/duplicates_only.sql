WITH flagged AS (
    SELECT row_id, household_id, lga, count(*) OVER (PARTITION BY household_id) > 1 AS is_duplicate
    FROM submissions
)
SELECT row_id, household_id, lga FROM flagged WHERE is_duplicate
