-- Revisits whose household id equals no submission's (null equals null).
SELECT r.row_id, r.household_id, r.checker_id
FROM revisits r
WHERE NOT EXISTS (
    SELECT 1 FROM submissions m WHERE m.household_id IS NOT DISTINCT FROM r.household_id
)
