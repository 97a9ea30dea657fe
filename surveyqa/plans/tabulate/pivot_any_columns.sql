WITH kept AS (
    SELECT lga, enumerator_id, people FROM submissions WHERE lga IS NOT NULL AND enumerator_id IS NOT NULL
),
cells AS (
    SELECT r.lga, c.enumerator_id
    FROM (SELECT DISTINCT lga FROM kept) AS r CROSS JOIN (SELECT DISTINCT enumerator_id FROM kept) AS c
)
SELECT lga, enumerator_id, count(people) AS count, CAST(sum(people) AS BIGINT) AS sum,
       CAST(sum(people) AS DOUBLE) / nullif(count(people), 0) AS mean, min(people) AS min, max(people) AS max
FROM cells LEFT JOIN kept USING (lga, enumerator_id)
GROUP BY lga, enumerator_id
