WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY row_id) AS rn FROM submissions
    ) WHERE rn = 1
),
long AS (
    SELECT 'found' AS variable, found AS answer FROM kept
    UNION ALL SELECT 'present', present FROM kept
    UNION ALL SELECT 'consent', consent FROM kept
    UNION ALL SELECT 'nets_ok', nets_ok FROM kept
    UNION ALL SELECT 'net_source', net_source FROM kept
),
c AS (SELECT variable, answer, count(*) AS frequency FROM long WHERE answer IS NOT NULL GROUP BY variable, answer)
SELECT variable, answer, false AS is_total, frequency, printf('%.2f', round_even(CAST(frequency AS DOUBLE) / sum(frequency) OVER (PARTITION BY variable) * 100.0 * 100.0, 0) / 100.0) || '%' AS percentage FROM c
UNION ALL
SELECT variable, 'Total', true, CAST(sum(frequency) AS BIGINT), '100.00%' FROM c GROUP BY variable
