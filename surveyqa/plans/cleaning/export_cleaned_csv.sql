-- The cleaned table with every value as text, as it reads back from CSV.
SELECT CAST(row_id AS VARCHAR) AS row_id,
       CASE WHEN count(*) OVER (PARTITION BY household_id) > 1 THEN 'true' ELSE 'false' END AS is_duplicate,
       coalesce(lga, '') || ' ' || coalesce(village, '') AS village_label,
       CAST(submission_uuid AS VARCHAR) AS submission_uuid,
       CAST(household_id AS VARCHAR) AS household_id,
       CAST(lga AS VARCHAR) AS lga,
       CAST(ward AS VARCHAR) AS ward,
       CAST(village AS VARCHAR) AS village,
       CAST(enumerator_id AS VARCHAR) AS enumerator_id,
       strftime(interviewed_at, '%Y-%m-%d %H:%M:%S.%f') AS interviewed_at,
       strftime(submitted_at, '%Y-%m-%d %H:%M:%S.%f') AS submitted_at,
       CAST(found AS VARCHAR) AS found,
       CAST(present AS VARCHAR) AS present,
       CAST(consent AS VARCHAR) AS consent,
       CAST(people AS VARCHAR) AS people,
       CAST(sleeping_spaces AS VARCHAR) AS sleeping_spaces,
       CAST(nets_hung AS VARCHAR) AS nets_hung,
       CAST(nets_not_hung AS VARCHAR) AS nets_not_hung,
       CAST(nets_ok AS VARCHAR) AS nets_ok,
       CAST(net_source AS VARCHAR) AS net_source,
       CAST(gps_lat AS VARCHAR) AS gps_lat,
       CAST(gps_lon AS VARCHAR) AS gps_lon,
       CAST(comments AS VARCHAR) AS comments
FROM submissions
