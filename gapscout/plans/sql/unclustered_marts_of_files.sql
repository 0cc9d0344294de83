-- The rows of the marts that the raw files give, without their cluster.
SELECT * FROM unclustered_marts(listings => listings_in_file_order, income_brackets => read_income_files)
