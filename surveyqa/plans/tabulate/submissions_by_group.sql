SELECT lga, count(people) AS total_submissions, count(DISTINCT household_id) AS valid_submissions
FROM submissions WHERE lga IS NOT NULL GROUP BY lga
