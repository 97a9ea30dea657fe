-- One row per pair and compared variable.
WITH d AS (
    SELECT m.row_id AS main_row_id, r.row_id AS revisit_row_id, 'people' AS variable,
           coalesce(m.lga, '') || ' - ' || coalesce(m.village, '') AS village_label, m.household_id,
           CAST(m.people AS VARCHAR) AS main_value, CAST(r.people AS VARCHAR) AS revisit_value, m.people IS NOT DISTINCT FROM r.people AS match
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
    UNION ALL
    SELECT m.row_id AS main_row_id, r.row_id AS revisit_row_id, 'sleeping_spaces' AS variable,
           coalesce(m.lga, '') || ' - ' || coalesce(m.village, '') AS village_label, m.household_id,
           CAST(m.sleeping_spaces AS VARCHAR) AS main_value, CASE WHEN r.sleeping_spaces IS NULL THEN NULL WHEN r.sleeping_spaces = floor(r.sleeping_spaces) THEN CAST(CAST(r.sleeping_spaces AS BIGINT) AS VARCHAR) ELSE CAST(r.sleeping_spaces AS VARCHAR) END AS revisit_value, CAST(m.sleeping_spaces AS DOUBLE) IS NOT DISTINCT FROM CAST(r.sleeping_spaces AS DOUBLE) AS match
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
    UNION ALL
    SELECT m.row_id AS main_row_id, r.row_id AS revisit_row_id, 'nets_hung' AS variable,
           coalesce(m.lga, '') || ' - ' || coalesce(m.village, '') AS village_label, m.household_id,
           CAST(m.nets_hung AS VARCHAR) AS main_value, CAST(r.nets_hung AS VARCHAR) AS revisit_value, m.nets_hung IS NOT DISTINCT FROM r.nets_hung AS match
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
    UNION ALL
    SELECT m.row_id AS main_row_id, r.row_id AS revisit_row_id, 'nets_not_hung' AS variable,
           coalesce(m.lga, '') || ' - ' || coalesce(m.village, '') AS village_label, m.household_id,
           CAST(m.nets_not_hung AS VARCHAR) AS main_value, CAST(r.nets_not_hung AS VARCHAR) AS revisit_value, m.nets_not_hung IS NOT DISTINCT FROM r.nets_not_hung AS match
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
    UNION ALL
    SELECT m.row_id AS main_row_id, r.row_id AS revisit_row_id, 'nets_ok' AS variable,
           coalesce(m.lga, '') || ' - ' || coalesce(m.village, '') AS village_label, m.household_id,
           m.nets_ok AS main_value, r.nets_ok AS revisit_value, lower(regexp_replace(m.nets_ok, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) IS NOT DISTINCT FROM lower(regexp_replace(r.nets_ok, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS match
    FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
)
SELECT main_row_id, revisit_row_id, variable, village_label, household_id, main_value, revisit_value,
       match, CAST(CASE WHEN match THEN 1 ELSE -1 END AS INTEGER) AS score
FROM d
