-- The scores of whole cities.
SELECT category_group, state, city, area_count, scores.total_individuals, current_supply, current_density,
       similarity_score, opportunity_score
FROM area_scores(candidate_areas => city_markets, group_members => city_members) AS scores
JOIN city_markets USING (state, city)
