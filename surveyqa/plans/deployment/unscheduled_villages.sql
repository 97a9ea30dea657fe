WITH pos AS (
    SELECT *, row_number() OVER (PARTITION BY lga, ward ORDER BY row_id) - 1 AS p,
           count(*) OVER (PARTITION BY lga, ward) AS n
    FROM village_frame WHERE lga IS NOT NULL AND ward IS NOT NULL
),
kept AS (
    SELECT *, dense_rank() OVER (PARTITION BY lga ORDER BY ward, p // 4) - 1 AS k
    FROM pos WHERE p // 4 < n // 4
)
SELECT row_id, lga, ward, village, 'no_area' AS reason FROM village_frame WHERE lga IS NULL OR ward IS NULL
UNION ALL
SELECT row_id, lga, ward, village, 'remainder' FROM pos WHERE p // 4 >= n // 4
UNION ALL
SELECT row_id, lga, ward, village, 'past_last_day' FROM kept WHERE k // 2 >= 20
