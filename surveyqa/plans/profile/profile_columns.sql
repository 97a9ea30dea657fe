-- One aggregate per column of submissions, stacked.
SELECT 'row_id' AS column_name, 'numeric' AS kind, count(row_id) AS non_null,
       count(DISTINCT row_id) AS "distinct", CAST(count(DISTINCT row_id) AS DOUBLE) / count(*) AS distinct_ratio,
       CAST(min(row_id) AS VARCHAR) AS min_value, CAST(max(row_id) AS VARCHAR) AS max_value, count(row_id) > 0 AND min(row_id) > -2147483648 AND max(row_id) < 2147483647 AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'submission_uuid' AS column_name, 'categorical' AS kind, count(submission_uuid) AS non_null,
       count(DISTINCT submission_uuid) AS "distinct", CAST(count(DISTINCT submission_uuid) AS DOUBLE) / count(*) AS distinct_ratio,
       min(submission_uuid) AS min_value, max(submission_uuid) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT submission_uuid) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'household_id' AS column_name, 'categorical' AS kind, count(household_id) AS non_null,
       count(DISTINCT household_id) AS "distinct", CAST(count(DISTINCT household_id) AS DOUBLE) / count(*) AS distinct_ratio,
       min(household_id) AS min_value, max(household_id) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT household_id) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'lga' AS column_name, 'categorical' AS kind, count(lga) AS non_null,
       count(DISTINCT lga) AS "distinct", CAST(count(DISTINCT lga) AS DOUBLE) / count(*) AS distinct_ratio,
       min(lga) AS min_value, max(lga) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT lga) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'ward' AS column_name, 'categorical' AS kind, count(ward) AS non_null,
       count(DISTINCT ward) AS "distinct", CAST(count(DISTINCT ward) AS DOUBLE) / count(*) AS distinct_ratio,
       min(ward) AS min_value, max(ward) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT ward) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'village' AS column_name, 'categorical' AS kind, count(village) AS non_null,
       count(DISTINCT village) AS "distinct", CAST(count(DISTINCT village) AS DOUBLE) / count(*) AS distinct_ratio,
       min(village) AS min_value, max(village) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT village) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'enumerator_id' AS column_name, 'categorical' AS kind, count(enumerator_id) AS non_null,
       count(DISTINCT enumerator_id) AS "distinct", CAST(count(DISTINCT enumerator_id) AS DOUBLE) / count(*) AS distinct_ratio,
       min(enumerator_id) AS min_value, max(enumerator_id) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT enumerator_id) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'interviewed_at' AS column_name, 'other' AS kind, count(interviewed_at) AS non_null,
       count(DISTINCT interviewed_at) AS "distinct", CAST(count(DISTINCT interviewed_at) AS DOUBLE) / count(*) AS distinct_ratio,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value, false AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'submitted_at' AS column_name, 'other' AS kind, count(submitted_at) AS non_null,
       count(DISTINCT submitted_at) AS "distinct", CAST(count(DISTINCT submitted_at) AS DOUBLE) / count(*) AS distinct_ratio,
       CAST(NULL AS VARCHAR) AS min_value, CAST(NULL AS VARCHAR) AS max_value, false AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'found' AS column_name, 'categorical' AS kind, count(found) AS non_null,
       count(DISTINCT found) AS "distinct", CAST(count(DISTINCT found) AS DOUBLE) / count(*) AS distinct_ratio,
       min(found) AS min_value, max(found) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT found) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'present' AS column_name, 'categorical' AS kind, count(present) AS non_null,
       count(DISTINCT present) AS "distinct", CAST(count(DISTINCT present) AS DOUBLE) / count(*) AS distinct_ratio,
       min(present) AS min_value, max(present) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT present) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'consent' AS column_name, 'categorical' AS kind, count(consent) AS non_null,
       count(DISTINCT consent) AS "distinct", CAST(count(DISTINCT consent) AS DOUBLE) / count(*) AS distinct_ratio,
       min(consent) AS min_value, max(consent) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT consent) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'people' AS column_name, 'numeric' AS kind, count(people) AS non_null,
       count(DISTINCT people) AS "distinct", CAST(count(DISTINCT people) AS DOUBLE) / count(*) AS distinct_ratio,
       CAST(min(people) AS VARCHAR) AS min_value, CAST(max(people) AS VARCHAR) AS max_value, count(people) > 0 AND min(people) > -2147483648 AND max(people) < 2147483647 AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'sleeping_spaces' AS column_name, 'numeric' AS kind, count(sleeping_spaces) AS non_null,
       count(DISTINCT sleeping_spaces) AS "distinct", CAST(count(DISTINCT sleeping_spaces) AS DOUBLE) / count(*) AS distinct_ratio,
       CAST(min(sleeping_spaces) AS VARCHAR) AS min_value, CAST(max(sleeping_spaces) AS VARCHAR) AS max_value, count(sleeping_spaces) > 0 AND min(sleeping_spaces) > -2147483648 AND max(sleeping_spaces) < 2147483647 AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'nets_hung' AS column_name, 'numeric' AS kind, count(nets_hung) AS non_null,
       count(DISTINCT nets_hung) AS "distinct", CAST(count(DISTINCT nets_hung) AS DOUBLE) / count(*) AS distinct_ratio,
       CAST(min(nets_hung) AS VARCHAR) AS min_value, CAST(max(nets_hung) AS VARCHAR) AS max_value, count(nets_hung) > 0 AND min(nets_hung) > -2147483648 AND max(nets_hung) < 2147483647 AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'nets_not_hung' AS column_name, 'numeric' AS kind, count(nets_not_hung) AS non_null,
       count(DISTINCT nets_not_hung) AS "distinct", CAST(count(DISTINCT nets_not_hung) AS DOUBLE) / count(*) AS distinct_ratio,
       CAST(min(nets_not_hung) AS VARCHAR) AS min_value, CAST(max(nets_not_hung) AS VARCHAR) AS max_value, count(nets_not_hung) > 0 AND min(nets_not_hung) > -2147483648 AND max(nets_not_hung) < 2147483647 AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'nets_ok' AS column_name, 'categorical' AS kind, count(nets_ok) AS non_null,
       count(DISTINCT nets_ok) AS "distinct", CAST(count(DISTINCT nets_ok) AS DOUBLE) / count(*) AS distinct_ratio,
       min(nets_ok) AS min_value, max(nets_ok) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT nets_ok) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'net_source' AS column_name, 'categorical' AS kind, count(net_source) AS non_null,
       count(DISTINCT net_source) AS "distinct", CAST(count(DISTINCT net_source) AS DOUBLE) / count(*) AS distinct_ratio,
       min(net_source) AS min_value, max(net_source) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT net_source) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
UNION ALL
SELECT 'gps_lat' AS column_name, 'numeric' AS kind, count(gps_lat) AS non_null,
       count(DISTINCT gps_lat) AS "distinct", CAST(count(DISTINCT gps_lat) AS DOUBLE) / count(*) AS distinct_ratio,
       CASE WHEN min(gps_lat) = floor(min(gps_lat)) THEN CAST(CAST(min(gps_lat) AS BIGINT) AS VARCHAR) ELSE CAST(min(gps_lat) AS VARCHAR) END AS min_value, CASE WHEN max(gps_lat) = floor(max(gps_lat)) THEN CAST(CAST(max(gps_lat) AS BIGINT) AS VARCHAR) ELSE CAST(max(gps_lat) AS VARCHAR) END AS max_value, false AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'gps_lon' AS column_name, 'numeric' AS kind, count(gps_lon) AS non_null,
       count(DISTINCT gps_lon) AS "distinct", CAST(count(DISTINCT gps_lon) AS DOUBLE) / count(*) AS distinct_ratio,
       CASE WHEN min(gps_lon) = floor(min(gps_lon)) THEN CAST(CAST(min(gps_lon) AS BIGINT) AS VARCHAR) ELSE CAST(min(gps_lon) AS VARCHAR) END AS min_value, CASE WHEN max(gps_lon) = floor(max(gps_lon)) THEN CAST(CAST(max(gps_lon) AS BIGINT) AS VARCHAR) ELSE CAST(max(gps_lon) AS VARCHAR) END AS max_value, false AS fits_int, false AS low_cardinality
FROM submissions
UNION ALL
SELECT 'comments' AS column_name, 'categorical' AS kind, count(comments) AS non_null,
       count(DISTINCT comments) AS "distinct", CAST(count(DISTINCT comments) AS DOUBLE) / count(*) AS distinct_ratio,
       min(comments) AS min_value, max(comments) AS max_value, false AS fits_int, coalesce(CAST(count(DISTINCT comments) AS DOUBLE) / count(*) < 0.5, false) AS low_cardinality
FROM submissions
