-- Every (submission, revisit) pair of equal household id; null pairs with null.
SELECT m.row_id AS main_row_id, r.row_id AS revisit_row_id, m.household_id
FROM submissions m JOIN revisits r ON m.household_id IS NOT DISTINCT FROM r.household_id
