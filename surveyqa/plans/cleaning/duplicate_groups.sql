-- A group whose forms carry no LGA (or no enumerator) lists none: an empty list.
SELECT household_id, count(*) AS rows, count(DISTINCT submission_uuid) AS distinct_forms,
       min(row_id) AS first_row_id,
       coalesce(list_sort(list_distinct(list(lga) FILTER (WHERE lga IS NOT NULL))), CAST([] AS VARCHAR[])) AS lgas,
       coalesce(list_sort(list_distinct(list(enumerator_id) FILTER (WHERE enumerator_id IS NOT NULL))), CAST([] AS VARCHAR[])) AS enumerators
FROM submissions GROUP BY household_id HAVING count(*) > 1
