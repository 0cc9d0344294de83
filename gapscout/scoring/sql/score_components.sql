-- The three components of each score before they are rescaled.
SELECT supply.*, scope, quantile,
       CASE WHEN least(list_dot_product(z, z), list_dot_product(ideal, ideal)) < 1e-24 THEN 0
            ELSE list_cosine_similarity(z, ideal) END AS similarity_score,
       ln(1 + current_density) AS log_density,
       ln(1 + greatest(total_individuals, 0)) AS log_population
FROM area_supply AS supply
JOIN area_vectors USING (postal_code, state)
JOIN ideal_vectors USING (category_group, scope)
