SELECT CAST(v AS BIGINT) AS total_villages, CAST(4 AS INTEGER) AS villages_per_day,
       CAST(ceil(v / 4.0) AS BIGINT) AS days_needed, CAST(v * 20 AS BIGINT) AS total_households,
       CAST(2 AS INTEGER) AS sup_per_lga, CAST(4 AS INTEGER) AS enum_per_sup, CAST(20 AS INTEGER) AS households_per_village
FROM (SELECT count(DISTINCT village) + max(CASE WHEN village IS NULL THEN 1 ELSE 0 END) AS v FROM village_frame)
