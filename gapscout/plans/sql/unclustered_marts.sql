-- The rows of the marts, without their cluster.
SELECT category_group, postal_code, city, state, total_individuals,
       similarity_score, opportunity_score, current_supply, current_density
FROM area_scores
