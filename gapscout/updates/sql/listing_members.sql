-- The clean listings of each group, whether or not their area has a profile.
SELECT * FROM group_members(join_listings_to_areas => clean_listings)
