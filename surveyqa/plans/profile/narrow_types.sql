SELECT 'row_id' AS column_name, 'BIGINT' AS from_type, CASE WHEN count(row_id) > 0 AND min(row_id) > -2147483648 AND max(row_id) < 2147483647 THEN 'INT' ELSE 'BIGINT' END AS to_type FROM submissions
UNION ALL
SELECT 'submission_uuid' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'household_id' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'lga' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'ward' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'village' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'enumerator_id' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'interviewed_at' AS column_name, 'TIMESTAMP_NTZ' AS from_type, 'TIMESTAMP_NTZ' AS to_type
UNION ALL
SELECT 'submitted_at' AS column_name, 'TIMESTAMP_NTZ' AS from_type, 'TIMESTAMP_NTZ' AS to_type
UNION ALL
SELECT 'found' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'present' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'consent' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'people' AS column_name, 'BIGINT' AS from_type, CASE WHEN count(people) > 0 AND min(people) > -2147483648 AND max(people) < 2147483647 THEN 'INT' ELSE 'BIGINT' END AS to_type FROM submissions
UNION ALL
SELECT 'sleeping_spaces' AS column_name, 'BIGINT' AS from_type, CASE WHEN count(sleeping_spaces) > 0 AND min(sleeping_spaces) > -2147483648 AND max(sleeping_spaces) < 2147483647 THEN 'INT' ELSE 'BIGINT' END AS to_type FROM submissions
UNION ALL
SELECT 'nets_hung' AS column_name, 'BIGINT' AS from_type, CASE WHEN count(nets_hung) > 0 AND min(nets_hung) > -2147483648 AND max(nets_hung) < 2147483647 THEN 'INT' ELSE 'BIGINT' END AS to_type FROM submissions
UNION ALL
SELECT 'nets_not_hung' AS column_name, 'BIGINT' AS from_type, CASE WHEN count(nets_not_hung) > 0 AND min(nets_not_hung) > -2147483648 AND max(nets_not_hung) < 2147483647 THEN 'INT' ELSE 'BIGINT' END AS to_type FROM submissions
UNION ALL
SELECT 'nets_ok' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'net_source' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
UNION ALL
SELECT 'gps_lat' AS column_name, 'DOUBLE' AS from_type, 'DOUBLE' AS to_type
UNION ALL
SELECT 'gps_lon' AS column_name, 'DOUBLE' AS from_type, 'DOUBLE' AS to_type
UNION ALL
SELECT 'comments' AS column_name, 'STRING' AS from_type, 'STRING' AS to_type
