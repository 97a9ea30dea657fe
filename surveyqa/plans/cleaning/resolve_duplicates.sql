WITH rows_ AS (
    SELECT row_id, household_id, submission_uuid, people, sleeping_spaces, nets_hung, nets_not_hung,
           lower(regexp_replace(nets_ok, '^[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+|[\s\pZ\x{0b}\x{1c}-\x{1f}\x{85}]+$', '', 'g')) AS nets_ok
    FROM submissions WHERE household_id IS NOT NULL
),
firsts AS (
    SELECT * FROM rows_ QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY row_id) = 1
),
compared AS (
    SELECT r.row_id, f.row_id AS first_row_id, r.household_id,
           row_number() OVER (PARTITION BY r.household_id, r.submission_uuid ORDER BY r.row_id) > 1 AS resent,
           list_filter([
               CASE WHEN r.people IS DISTINCT FROM f.people THEN 'people' END,
               CASE WHEN r.sleeping_spaces IS DISTINCT FROM f.sleeping_spaces THEN 'sleeping_spaces' END,
               CASE WHEN r.nets_hung IS DISTINCT FROM f.nets_hung THEN 'nets_hung' END,
               CASE WHEN r.nets_not_hung IS DISTINCT FROM f.nets_not_hung THEN 'nets_not_hung' END,
               CASE WHEN r.nets_ok IS DISTINCT FROM f.nets_ok THEN 'nets_ok' END], lambda v: v IS NOT NULL) AS differs_in
    FROM rows_ r JOIN firsts f USING (household_id)
)
SELECT row_id, first_row_id, household_id,
       CASE WHEN resent THEN 'resent' WHEN len(differs_in) = 0 THEN 'same_answers' ELSE 'conflict' END AS kind, differs_in
FROM compared WHERE row_id <> first_row_id
