-- Frame rows without an earlier form, scheduled by plain window functions for
-- ten days from 2026-03-12; supervisors are numbered over the whole frame.
WITH lgas AS (
    SELECT lga, row_number() OVER (ORDER BY lga) - 1 AS r
    FROM (SELECT DISTINCT lga FROM village_frame WHERE lga IS NOT NULL)
),
named AS (
    SELECT *, lower(regexp_replace(lga, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS l,
           lower(regexp_replace(ward, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS w,
           lower(regexp_replace(village, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS v
    FROM village_frame
),
reached AS (
    SELECT lower(regexp_replace(lga, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS l,
           lower(regexp_replace(ward, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS w,
           lower(regexp_replace(village, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS v
    FROM submissions WHERE submitted_at < TIMESTAMP '2026-03-12 00:00:00'
),
remaining AS (
    SELECT row_id, lga, ward, village FROM named
    WHERE NOT EXISTS (SELECT 1 FROM reached WHERE reached.l = named.l AND reached.w = named.w AND reached.v = named.v)
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY lga, ward ORDER BY row_id) - 1 AS p,
           count(*) OVER (PARTITION BY lga, ward) AS n
    FROM remaining WHERE lga IS NOT NULL AND ward IS NOT NULL
),
ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY lga ORDER BY ward, p // 4) - 1 AS k FROM pos WHERE p // 4 < n // 4
),
dealt AS (
    SELECT row_id, p, k // 2 AS day, lgas.r * 2 + k % 2 + 1 AS m FROM ranked JOIN lgas USING (lga) WHERE k // 2 < 10
)
SELECT row_id, lga, ward, village,
       CAST(DATE '2026-03-12' + CAST(day AS INTEGER) AS DATE) AS survey_date,
       chr(CAST(65 + (m - 1) % 26 AS INTEGER)) || CAST(m AS VARCHAR) AS supervisor,
       chr(CAST(65 + (m - 1) % 26 AS INTEGER)) || CAST(m AS VARCHAR) || '_' || CAST(p % 4 + 1 AS VARCHAR) AS enumerator
FROM remaining LEFT JOIN dealt USING (row_id)
