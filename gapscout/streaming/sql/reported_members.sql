-- The updates that report a clean listing, once for each of its groups.
SELECT members.*, update_id, changed_at, received_at
FROM listing_members(listings => reported_listings) AS members JOIN reported_listings USING (src_order)
