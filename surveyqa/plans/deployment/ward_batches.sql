SELECT row_id, lga, ward, village, CAST(p // 4 AS INTEGER) AS batch, CAST(p % 4 + 1 AS INTEGER) AS slot
FROM (
    SELECT *, row_number() OVER (PARTITION BY lga, ward ORDER BY row_id) - 1 AS p,
           count(*) OVER (PARTITION BY lga, ward) AS n
    FROM village_frame WHERE lga IS NOT NULL AND ward IS NOT NULL
) WHERE p // 4 < n // 4
