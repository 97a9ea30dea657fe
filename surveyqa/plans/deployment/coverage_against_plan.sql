WITH f AS (
    SELECT lower(regexp_replace(lga, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS lga, lower(regexp_replace(village, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS village FROM village_frame WHERE lga IS NOT NULL
),
s AS (
    SELECT lower(regexp_replace(lga, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS lga, lower(regexp_replace(village, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS village, household_id FROM submissions WHERE lga IS NOT NULL
),
planned AS (SELECT lga, count(DISTINCT village) AS planned_villages FROM f GROUP BY lga),
reached AS (
    SELECT lga, count(*) AS reached_villages FROM (
        SELECT DISTINCT lga, village FROM f WHERE village IS NOT NULL
        INTERSECT
        SELECT DISTINCT lga, village FROM s WHERE village IS NOT NULL
    ) GROUP BY lga
),
hh AS (SELECT lga, count(DISTINCT household_id) AS reached_households FROM s GROUP BY lga)
SELECT p.lga, CAST(p.planned_villages AS BIGINT) AS planned_villages,
       CAST(coalesce(r.reached_villages, 0) AS BIGINT) AS reached_villages,
       CAST(20 * p.planned_villages AS BIGINT) AS planned_households,
       CAST(coalesce(h.reached_households, 0) AS BIGINT) AS reached_households
FROM planned p LEFT JOIN reached r USING (lga) LEFT JOIN hh h USING (lga)
