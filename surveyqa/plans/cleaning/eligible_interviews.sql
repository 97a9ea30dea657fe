SELECT row_id, found, present, consent FROM submissions
WHERE coalesce(contains(lower(found), 'yes'), false) AND (coalesce(contains(lower(present), 'yes'), false) OR coalesce(contains(lower(present), 'no_but_will_return'), false)) AND coalesce(contains(lower(consent), 'yes'), false)
