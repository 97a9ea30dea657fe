WITH f AS (
    SELECT lower(regexp_replace(lga, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS lga, lower(regexp_replace(ward, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS ward, lower(regexp_replace(village, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS village
    FROM village_frame WHERE lga IS NOT NULL AND village IS NOT NULL
),
v AS (
    SELECT DISTINCT lower(regexp_replace(lga, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS lga, lower(regexp_replace(village, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS village
    FROM submissions WHERE lga IS NOT NULL AND village IS NOT NULL
)
SELECT lga, ward, village, count(*) AS frame_rows
FROM f
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.lga = f.lga AND v.village = f.village)
GROUP BY lga, ward, village
