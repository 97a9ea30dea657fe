SELECT enumerator_id, count(*) AS total_submissions,
       count(DISTINCT household_id) AS valid_submissions,
       count(household_id) - count(DISTINCT household_id) AS duplicate_count,
       min(interviewed_at) AS first_interview, max(interviewed_at) AS last_interview
FROM submissions GROUP BY enumerator_id
