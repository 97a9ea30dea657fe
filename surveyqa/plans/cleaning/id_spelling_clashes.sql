SELECT upper(regexp_replace(household_id, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS normalized_id,
       list_sort(list_distinct(list(household_id))) AS spellings, count(*) AS forms
FROM submissions WHERE household_id IS NOT NULL
GROUP BY upper(regexp_replace(household_id, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))
HAVING count(DISTINCT household_id) > 1
