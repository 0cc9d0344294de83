-- The area profiles of the income files.
SELECT * FROM area_profiles(income_brackets => read_income_files)
