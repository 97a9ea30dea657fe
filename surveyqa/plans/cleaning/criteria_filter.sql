SELECT row_id, people, household_id, village, nets_ok FROM submissions
WHERE coalesce(people > 20, false)
   OR household_id IS NULL OR household_id = ''
   OR coalesce(contains(lower(village), 'ka'), false)
   OR coalesce(starts_with(nets_ok, ' '), false)
