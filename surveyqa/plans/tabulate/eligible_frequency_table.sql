WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY row_id) AS rn FROM submissions WHERE coalesce(contains(lower(found), 'yes'), false) AND (coalesce(contains(lower(present), 'yes'), false) OR coalesce(contains(lower(present), 'no_but_will_return'), false)) AND coalesce(contains(lower(consent), 'yes'), false)
    ) WHERE rn = 1
),
c AS (SELECT nets_ok AS answer, count(*) AS frequency FROM kept WHERE nets_ok IS NOT NULL GROUP BY nets_ok)
SELECT answer, false AS is_total, frequency, printf('%.2f', round_even(CAST(frequency AS DOUBLE) / sum(frequency) OVER () * 100.0 * 100.0, 0) / 100.0) || '%' AS percentage FROM c
UNION ALL
SELECT 'Total', true, CAST(coalesce(sum(frequency), 0) AS BIGINT), '100.00%' FROM c
