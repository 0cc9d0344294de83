-- The clean listings of the listing files.
SELECT * EXCLUDE (src_order) FROM clean_listings(listings => listings_in_file_order)
