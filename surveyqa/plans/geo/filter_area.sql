SELECT row_id, lga, ward FROM household_points WHERE lga = (SELECT lga FROM household_points WHERE lga IS NOT NULL GROUP BY lga ORDER BY count(*) DESC, lga LIMIT 1)
