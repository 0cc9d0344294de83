-- The range of each component over a group's areas.
SELECT category_group, scope, quantile,
       min(similarity_score) AS min_similarity, max(similarity_score) AS max_similarity,
       min(log_density) AS min_density, max(log_density) AS max_density,
       min(log_population) AS min_population, max(log_population) AS max_population
FROM score_components
GROUP BY ALL
