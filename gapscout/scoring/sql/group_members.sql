-- The joined listings of each group, with their success.
SELECT category_group, src_order, business_id, postal_code, state,
       CASE WHEN isfinite(stars) AND review_count >= 0 THEN stars * ln(1 + review_count::DOUBLE) END AS business_success
FROM join_listings_to_areas JOIN default_groups ON list_has_any(categories, labels)
