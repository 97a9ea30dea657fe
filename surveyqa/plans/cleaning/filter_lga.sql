-- Without a chosen LGA every submission is kept.
SELECT row_id, household_id, lga FROM submissions
