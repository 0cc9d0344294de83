-- The clean listings with the profile of their area.
SELECT * FROM clean_listings JOIN area_profiles USING (postal_code, state)
