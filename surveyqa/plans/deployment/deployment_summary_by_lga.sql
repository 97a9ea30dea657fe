SELECT lga, CAST(v AS BIGINT) AS total_villages, CAST(ceil(v / 4.0) AS BIGINT) AS days_needed,
       CAST(v * 20 AS BIGINT) AS total_households
FROM (
    SELECT lga, count(DISTINCT village) + max(CASE WHEN village IS NULL THEN 1 ELSE 0 END) AS v
    FROM village_frame WHERE lga IS NOT NULL GROUP BY lga
)
