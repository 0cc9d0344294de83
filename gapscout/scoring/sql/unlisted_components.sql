-- The score components of the areas without a listing, standardized like the candidate areas.
WITH unlisted AS (
    SELECT * FROM area_profiles ANTI JOIN join_listings_to_areas USING (postal_code, state)
    WHERE ratio_under_25k IS NOT NULL
), vectors AS (
    SELECT scope, postal_code, state,
           list(CASE WHEN deviation < 1e-12 THEN 0 ELSE (value - mean) / deviation END ORDER BY feature) AS z
    FROM (UNPIVOT unlisted ON COLUMNS('ratio_|total_individuals') INTO NAME feature VALUE value)
    JOIN (SELECT DISTINCT scope, feature, mean, deviation FROM feature_zscores) USING (feature)
    GROUP BY ALL
)
SELECT category_group, scope, quantile, postal_code, state, total_individuals,
       CASE WHEN least(list_dot_product(z, z), list_dot_product(ideal, ideal)) < 1e-24 THEN 0
            ELSE list_cosine_similarity(z, ideal) END AS similarity_score,
       0 AS log_density,
       ln(1 + greatest(total_individuals, 0)) AS log_population
FROM unlisted JOIN vectors USING (postal_code, state) JOIN ideal_vectors USING (scope)
