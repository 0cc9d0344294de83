-- The group members of the pooled areas, under the code of their city.
SELECT members.* REPLACE (to_json([state, city])::VARCHAR AS postal_code)
FROM group_members AS members JOIN candidate_areas USING (postal_code, state)
WHERE city IS NOT NULL AND total_individuals > 0
