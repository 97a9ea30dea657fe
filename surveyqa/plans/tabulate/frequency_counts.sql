WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY row_id) AS rn FROM submissions
    ) WHERE rn = 1
),
c AS (SELECT nets_ok AS answer, count(*) AS households FROM kept WHERE nets_ok IS NOT NULL GROUP BY nets_ok)
SELECT answer, households,
       round_even(CAST(households AS DOUBLE) / sum(households) OVER () * 100.0 * 10.0, 0) / 10.0 AS share
FROM c
