WITH lgas AS (
    SELECT lga, row_number() OVER (ORDER BY lga) - 1 AS r
    FROM (SELECT DISTINCT lga FROM village_frame WHERE lga IS NOT NULL)
),
roster AS (
    SELECT lga, s AS sup_idx, r * 2 + s AS m FROM (SELECT lga, r, unnest([1, 2]) AS s FROM lgas)
)
SELECT lga, chr(CAST(65 + (m - 1) % 26 AS INTEGER)) || CAST(m AS VARCHAR) AS supervisor,
       chr(CAST(65 + (m - 1) % 26 AS INTEGER)) || CAST(m AS VARCHAR) || '_' || CAST(j AS VARCHAR) AS enumerator
FROM (SELECT *, unnest([1, 2, 3, 4]) AS j FROM roster)
