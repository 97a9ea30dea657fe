SELECT lga, count(*) AS total_submissions,
       count(DISTINCT household_id) AS valid_submissions,
       count(household_id) - count(DISTINCT household_id) AS duplicate_count
FROM submissions GROUP BY lga
