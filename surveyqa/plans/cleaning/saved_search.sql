SELECT row_id, household_id, lga, enumerator_id, people, nets_hung, nets_ok, submitted_at
FROM submissions
WHERE (people > 12 OR (people BETWEEN 7 AND 12 AND nets_hung < 2))
  AND NOT coalesce(starts_with(lower(nets_ok), 'yes'), false)
  AND coalesce(comments, '') = ''
  AND submitted_at >= TIMESTAMP '2026-03-04 00:00:00'
