-- The number of rows that each stage stores when the flow runs on the raw files.
SELECT 'city_map' AS stage, count(*) AS row_count FROM city_consensus(listings => listings_in_file_order)
UNION ALL SELECT 'listings', count(*) FROM ingest_listing_files
UNION ALL SELECT 'profiles', count(*) FROM ingest_income_files
UNION ALL SELECT 'joined', count(*)
FROM join_listings_to_areas(listings => listings_in_file_order, income_brackets => read_income_files)
UNION ALL SELECT 'clusters', count(*)
FROM candidate_areas(listings => listings_in_file_order, income_brackets => read_income_files)
UNION ALL SELECT 'marts', count(*) FROM unclustered_marts_of_files
