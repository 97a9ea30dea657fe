SELECT CAST(row_number() OVER (ORDER BY lga) AS INTEGER) AS position, lga
FROM (SELECT DISTINCT lga FROM village_frame WHERE lga IS NOT NULL)
