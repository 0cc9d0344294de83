-- Each score with its components and rank.
SELECT category_group, postal_code, state, similarity_norm, density_norm, population_norm, opportunity_score, score_rank
FROM area_scores
