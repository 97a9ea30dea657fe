WITH f AS (
    SELECT household_id, min(interviewed_at) AS first_interview FROM submissions
    WHERE household_id IS NOT NULL GROUP BY household_id
),
j AS (
    SELECT r.checker_id, f.household_id AS hh,
           epoch_us(r.revisited_at) - epoch_us(f.first_interview) AS lag_us
    FROM revisits r LEFT JOIN f ON r.household_id = f.household_id
)
SELECT checker_id, count(*) AS revisits, count(hh) AS matched,
       CAST(sum(lag_us) AS DOUBLE) / count(lag_us) / CAST(3600000000 AS DOUBLE) AS mean_lag_hours,
       count(*) FILTER (WHERE lag_us > 259200000000) AS late,
       CAST(sum(abs(lag_us - 172800000000)) AS DOUBLE) / count(lag_us) / CAST(3600000000 AS DOUBLE) AS mean_gap_from_plan_hours
FROM j GROUP BY checker_id
