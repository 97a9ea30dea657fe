SELECT enumerator_id, CAST(interviewed_at AS DATE) AS interview_date, count(*) AS submissions,
       count(DISTINCT lower(regexp_replace(village, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g'))) AS villages, count(DISTINCT household_id) AS households
FROM submissions GROUP BY enumerator_id, CAST(interviewed_at AS DATE)
