-- The first eligible interview of every household, per LGA and overall.
WITH kept AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY household_id ORDER BY row_id) AS rn FROM submissions
        WHERE coalesce(contains(lower(found), 'yes'), false) AND (coalesce(contains(lower(present), 'yes'), false) OR coalesce(contains(lower(present), 'no_but_will_return'), false)) AND coalesce(contains(lower(consent), 'yes'), false)
    ) WHERE rn = 1
),
labelled AS (
    SELECT lga AS area, false AS is_total, * FROM kept
    UNION ALL SELECT 'Total', true, * FROM kept
),
sums AS (
    SELECT area AS lga, is_total, count(*) AS households, sum(people) AS people, sum(nets_hung) AS nets_hung,
           sum(nets_not_hung) AS nets_not_hung,
           sum(nets_hung) FILTER (nets_not_hung IS NOT NULL) AS hung,
           sum(nets_hung + nets_not_hung) AS nets,
           sum(nets_hung) FILTER (sleeping_spaces IS NOT NULL) AS covered,
           sum(sleeping_spaces) FILTER (nets_hung IS NOT NULL) AS spaces
    FROM labelled GROUP BY area, is_total
)
SELECT lga, is_total, households, CAST(coalesce(people, 0) AS BIGINT) AS people,
       CAST(coalesce(nets_hung, 0) AS BIGINT) AS nets_hung, CAST(coalesce(nets_not_hung, 0) AS BIGINT) AS nets_not_hung,
       coalesce(100.0::DOUBLE * hung / nullif(nets, 0), 0) AS hung_pct,
       coalesce(100.0::DOUBLE * covered / nullif(spaces, 0), 0) AS covered_pct
FROM sums
