-- The schedule by plain window functions: position in ward, full batches,
-- rank of (ward, batch) in the LGA, two supervisors a day for twenty days.
WITH lgas AS (
    SELECT lga, row_number() OVER (ORDER BY lga) - 1 AS r
    FROM (SELECT DISTINCT lga FROM village_frame WHERE lga IS NOT NULL)
),
pos AS (
    SELECT *, row_number() OVER (PARTITION BY lga, ward ORDER BY row_id) - 1 AS p,
           count(*) OVER (PARTITION BY lga, ward) AS n
    FROM village_frame WHERE lga IS NOT NULL AND ward IS NOT NULL
),
kept AS (
    SELECT *, p // 4 AS batch FROM pos WHERE p // 4 < n // 4
),
ranked AS (
    SELECT kept.*, dense_rank() OVER (PARTITION BY lga ORDER BY ward, batch) - 1 AS k FROM kept
),
numbered AS (
    SELECT ranked.*, k // 2 AS day, lgas.r * 2 + k % 2 + 1 AS m
    FROM ranked JOIN lgas USING (lga)
),
assign AS (
    SELECT row_id, CAST(DATE '2026-03-02' + CAST(day AS INTEGER) AS DATE) AS survey_date, lga, ward, village,
           chr(CAST(65 + (m - 1) % 26 AS INTEGER)) || CAST(m AS VARCHAR) AS supervisor,
           chr(CAST(65 + (m - 1) % 26 AS INTEGER)) || CAST(m AS VARCHAR) || '_' || CAST(p % 4 + 1 AS VARCHAR) AS enumerator,
           coalesce(revisit_status, 'NO') AS revisit_status,
           CAST(batch AS INTEGER) AS batch, CAST(k AS INTEGER) AS k, CAST(day AS INTEGER) AS day
    FROM numbered WHERE day < 20
)
SELECT DISTINCT lga, ward, batch, k, day, supervisor, survey_date FROM assign
