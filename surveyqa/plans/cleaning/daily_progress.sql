SELECT CAST(interviewed_at AS DATE) AS interview_date, lga, count(*) AS submissions,
       count(DISTINCT household_id) AS households,
       count(*) FILTER (WHERE coalesce(contains(lower(found), 'yes'), false) AND (coalesce(contains(lower(present), 'yes'), false) OR coalesce(contains(lower(present), 'no_but_will_return'), false)) AND coalesce(contains(lower(consent), 'yes'), false)) AS eligible
FROM submissions GROUP BY CAST(interviewed_at AS DATE), lga
