SELECT lga, count(people) FILTER (WHERE nets_ok = 'Yes') AS "Yes",
       count(people) FILTER (WHERE nets_ok = 'No') AS "No"
FROM submissions WHERE lga IS NOT NULL AND nets_ok IN ('Yes', 'No') GROUP BY lga
