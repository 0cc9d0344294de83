-- Each clean listing once for every different item of its categories.
SELECT src_order, business_id, postal_code, state, unnest(list_distinct(categories)) AS label FROM clean_listings
