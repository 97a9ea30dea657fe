-- Brute force over every (submission, revisit) pair of equal household id.
WITH long AS (
    SELECT 1 AS pos, 'people' AS variable, CASE WHEN m.people IS NOT DISTINCT FROM r.people THEN 1 ELSE 0 END AS hit
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
    UNION ALL
    SELECT 2 AS pos, 'sleeping_spaces' AS variable, CASE WHEN CAST(m.sleeping_spaces AS DOUBLE) IS NOT DISTINCT FROM CAST(r.sleeping_spaces AS DOUBLE) THEN 1 ELSE 0 END AS hit
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
    UNION ALL
    SELECT 3 AS pos, 'nets_hung' AS variable, CASE WHEN m.nets_hung IS NOT DISTINCT FROM r.nets_hung THEN 1 ELSE 0 END AS hit
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
    UNION ALL
    SELECT 4 AS pos, 'nets_not_hung' AS variable, CASE WHEN m.nets_not_hung IS NOT DISTINCT FROM r.nets_not_hung THEN 1 ELSE 0 END AS hit
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
    UNION ALL
    SELECT 5 AS pos, 'nets_ok' AS variable, CASE WHEN lower(regexp_replace(m.nets_ok, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IS NOT DISTINCT FROM lower(regexp_replace(r.nets_ok, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) THEN 1 ELSE 0 END AS hit
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
),
vars AS (
    SELECT * FROM (VALUES (1, 'people'), (2, 'sleeping_spaces'), (3, 'nets_hung'),
                          (4, 'nets_not_hung'), (5, 'nets_ok')) AS v(pos, variable)
),
sums AS (
    SELECT v.pos, v.variable, CAST(coalesce(sum(l.hit), 0) AS BIGINT) AS matches,
           CAST(count(l.hit) AS BIGINT) AS pairs
    FROM vars v LEFT JOIN long l ON l.pos = v.pos
    GROUP BY v.pos, v.variable
)
SELECT variable, matches, pairs,
       CASE WHEN pairs = 0 THEN 0.0 ELSE CAST(100.0 AS DOUBLE) * matches / pairs END AS agreement_pct,
       printf('%.2f', CASE WHEN pairs = 0 THEN 0.0 ELSE CAST(100.0 AS DOUBLE) * matches / pairs END) || '%' AS agreement_text
FROM sums
ORDER BY pos
