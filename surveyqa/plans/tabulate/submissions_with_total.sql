WITH g AS (
    SELECT lga, count(people) AS total_submissions, count(DISTINCT household_id) AS valid_submissions
    FROM submissions WHERE lga IS NOT NULL GROUP BY lga
)
SELECT lga, false AS is_total, total_submissions, valid_submissions FROM g
UNION ALL
SELECT 'Total', true, CAST(coalesce(sum(total_submissions), 0) AS BIGINT), CAST(coalesce(sum(valid_submissions), 0) AS BIGINT) FROM g
