WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lga, household_id ORDER BY row_id) AS rn
        FROM submissions WHERE lga IS NOT NULL
    ) WHERE rn = 1
),
c AS (SELECT lga, nets_ok AS answer, count(*) AS frequency FROM kept WHERE nets_ok IS NOT NULL GROUP BY lga, nets_ok)
SELECT lga, answer, frequency, printf('%.2f', round_even(CAST(frequency AS DOUBLE) / sum(frequency) OVER (PARTITION BY lga) * 100.0 * 100.0, 0) / 100.0) || '%' AS percentage FROM c
