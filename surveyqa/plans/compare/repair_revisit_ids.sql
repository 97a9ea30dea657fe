-- Every unknown revisit id against every submission id.
WITH known AS (SELECT DISTINCT household_id AS id, lower(regexp_replace(household_id, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS text FROM submissions WHERE household_id IS NOT NULL),
orphans AS (
    SELECT *, lower(regexp_replace(household_id, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS text FROM revisits
    WHERE household_id IS NOT NULL AND household_id NOT IN (SELECT id FROM known)
),
scored AS (
    SELECT o.row_id AS revisit_row_id, o.household_id, k.id AS candidate_id,
           max(CASE WHEN k.id IS NULL THEN 0 ELSE
               CAST(s.people IS NOT DISTINCT FROM o.people AS INTEGER)
               + CAST(CAST(s.sleeping_spaces AS DOUBLE) IS NOT DISTINCT FROM o.sleeping_spaces AS INTEGER)
               + CAST(s.nets_hung IS NOT DISTINCT FROM o.nets_hung AS INTEGER)
               + CAST(s.nets_not_hung IS NOT DISTINCT FROM o.nets_not_hung AS INTEGER)
               + CAST(lower(regexp_replace(s.nets_ok, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IS NOT DISTINCT FROM lower(regexp_replace(o.nets_ok, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS INTEGER) END) AS matches
    FROM orphans o LEFT JOIN known k ON damerau_levenshtein(o.text, k.text) <= 1
    LEFT JOIN submissions s ON s.household_id = k.id
    GROUP BY ALL
)
SELECT revisit_row_id, household_id, candidate_id, matches,
       candidate_id IS NOT NULL AND matches = max(matches) OVER (PARTITION BY revisit_row_id) AS is_best
FROM scored
