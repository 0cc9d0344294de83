-- Each update that is no removal, once, as a listing numbered by its id.
SELECT DISTINCT update_id AS src_order, * FROM listing_updates WHERE removed IS NOT true
