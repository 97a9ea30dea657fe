SELECT row_id, lga, ward, distribution_point, village, coalesce(revisit_status, 'NO') AS revisit_status
FROM village_frame
